SELECT split, 'quality' AS column_name, count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE quality IS NULL)::BIGINT AS nulls,
       (0)::BIGINT AS nan_values, (0)::BIGINT AS infinite_values,
       min(quality::DOUBLE) FILTER (WHERE isfinite(quality)) AS min_value,
       max(quality::DOUBLE) FILTER (WHERE isfinite(quality)) AS max_value
FROM wine_samples GROUP BY split
UNION ALL
SELECT split, 'fixed_acidity' AS column_name, count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE fixed_acidity IS NULL)::BIGINT AS nulls,
       (count(*) FILTER (WHERE isnan(fixed_acidity)))::BIGINT AS nan_values, (count(*) FILTER (WHERE isinf(fixed_acidity)))::BIGINT AS infinite_values,
       min(fixed_acidity::DOUBLE) FILTER (WHERE isfinite(fixed_acidity)) AS min_value,
       max(fixed_acidity::DOUBLE) FILTER (WHERE isfinite(fixed_acidity)) AS max_value
FROM wine_samples GROUP BY split
UNION ALL
SELECT split, 'volatile_acidity' AS column_name, count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE volatile_acidity IS NULL)::BIGINT AS nulls,
       (count(*) FILTER (WHERE isnan(volatile_acidity)))::BIGINT AS nan_values, (count(*) FILTER (WHERE isinf(volatile_acidity)))::BIGINT AS infinite_values,
       min(volatile_acidity::DOUBLE) FILTER (WHERE isfinite(volatile_acidity)) AS min_value,
       max(volatile_acidity::DOUBLE) FILTER (WHERE isfinite(volatile_acidity)) AS max_value
FROM wine_samples GROUP BY split
UNION ALL
SELECT split, 'citric_acid' AS column_name, count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE citric_acid IS NULL)::BIGINT AS nulls,
       (count(*) FILTER (WHERE isnan(citric_acid)))::BIGINT AS nan_values, (count(*) FILTER (WHERE isinf(citric_acid)))::BIGINT AS infinite_values,
       min(citric_acid::DOUBLE) FILTER (WHERE isfinite(citric_acid)) AS min_value,
       max(citric_acid::DOUBLE) FILTER (WHERE isfinite(citric_acid)) AS max_value
FROM wine_samples GROUP BY split
UNION ALL
SELECT split, 'residual_sugar' AS column_name, count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE residual_sugar IS NULL)::BIGINT AS nulls,
       (count(*) FILTER (WHERE isnan(residual_sugar)))::BIGINT AS nan_values, (count(*) FILTER (WHERE isinf(residual_sugar)))::BIGINT AS infinite_values,
       min(residual_sugar::DOUBLE) FILTER (WHERE isfinite(residual_sugar)) AS min_value,
       max(residual_sugar::DOUBLE) FILTER (WHERE isfinite(residual_sugar)) AS max_value
FROM wine_samples GROUP BY split
UNION ALL
SELECT split, 'chlorides' AS column_name, count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE chlorides IS NULL)::BIGINT AS nulls,
       (count(*) FILTER (WHERE isnan(chlorides)))::BIGINT AS nan_values, (count(*) FILTER (WHERE isinf(chlorides)))::BIGINT AS infinite_values,
       min(chlorides::DOUBLE) FILTER (WHERE isfinite(chlorides)) AS min_value,
       max(chlorides::DOUBLE) FILTER (WHERE isfinite(chlorides)) AS max_value
FROM wine_samples GROUP BY split
UNION ALL
SELECT split, 'free_sulfur_dioxide' AS column_name, count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE free_sulfur_dioxide IS NULL)::BIGINT AS nulls,
       (0)::BIGINT AS nan_values, (0)::BIGINT AS infinite_values,
       min(free_sulfur_dioxide::DOUBLE) FILTER (WHERE isfinite(free_sulfur_dioxide)) AS min_value,
       max(free_sulfur_dioxide::DOUBLE) FILTER (WHERE isfinite(free_sulfur_dioxide)) AS max_value
FROM wine_samples GROUP BY split
UNION ALL
SELECT split, 'total_sulfur_dioxide' AS column_name, count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE total_sulfur_dioxide IS NULL)::BIGINT AS nulls,
       (0)::BIGINT AS nan_values, (0)::BIGINT AS infinite_values,
       min(total_sulfur_dioxide::DOUBLE) FILTER (WHERE isfinite(total_sulfur_dioxide)) AS min_value,
       max(total_sulfur_dioxide::DOUBLE) FILTER (WHERE isfinite(total_sulfur_dioxide)) AS max_value
FROM wine_samples GROUP BY split
UNION ALL
SELECT split, 'density' AS column_name, count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE density IS NULL)::BIGINT AS nulls,
       (count(*) FILTER (WHERE isnan(density)))::BIGINT AS nan_values, (count(*) FILTER (WHERE isinf(density)))::BIGINT AS infinite_values,
       min(density::DOUBLE) FILTER (WHERE isfinite(density)) AS min_value,
       max(density::DOUBLE) FILTER (WHERE isfinite(density)) AS max_value
FROM wine_samples GROUP BY split
UNION ALL
SELECT split, 'ph' AS column_name, count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE ph IS NULL)::BIGINT AS nulls,
       (count(*) FILTER (WHERE isnan(ph)))::BIGINT AS nan_values, (count(*) FILTER (WHERE isinf(ph)))::BIGINT AS infinite_values,
       min(ph::DOUBLE) FILTER (WHERE isfinite(ph)) AS min_value,
       max(ph::DOUBLE) FILTER (WHERE isfinite(ph)) AS max_value
FROM wine_samples GROUP BY split
UNION ALL
SELECT split, 'sulphates' AS column_name, count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE sulphates IS NULL)::BIGINT AS nulls,
       (count(*) FILTER (WHERE isnan(sulphates)))::BIGINT AS nan_values, (count(*) FILTER (WHERE isinf(sulphates)))::BIGINT AS infinite_values,
       min(sulphates::DOUBLE) FILTER (WHERE isfinite(sulphates)) AS min_value,
       max(sulphates::DOUBLE) FILTER (WHERE isfinite(sulphates)) AS max_value
FROM wine_samples GROUP BY split
UNION ALL
SELECT split, 'alcohol' AS column_name, count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE alcohol IS NULL)::BIGINT AS nulls,
       (count(*) FILTER (WHERE isnan(alcohol)))::BIGINT AS nan_values, (count(*) FILTER (WHERE isinf(alcohol)))::BIGINT AS infinite_values,
       min(alcohol::DOUBLE) FILTER (WHERE isfinite(alcohol)) AS min_value,
       max(alcohol::DOUBLE) FILTER (WHERE isfinite(alcohol)) AS max_value
FROM wine_samples GROUP BY split
