WITH t AS (
  SELECT quality AS label, alcohol, sulphates, ph, density, free_sulfur_dioxide, total_sulfur_dioxide, chlorides, residual_sugar, citric_acid, volatile_acidity, fixed_acidity
  FROM (SELECT * FROM wine_samples WHERE split = 'train' QUALIFY ROW_NUMBER() OVER (PARTITION BY sample_id, split ORDER BY ingested_at DESC, batch_id DESC, winery_id DESC NULLS LAST, wine_type DESC NULLS LAST, vintage DESC NULLS LAST, fixed_acidity DESC NULLS LAST, volatile_acidity DESC NULLS LAST, citric_acid DESC NULLS LAST, residual_sugar DESC NULLS LAST, chlorides DESC NULLS LAST, free_sulfur_dioxide DESC NULLS LAST, total_sulfur_dioxide DESC NULLS LAST, density DESC NULLS LAST, ph DESC NULLS LAST, sulphates DESC NULLS LAST, alcohol DESC NULLS LAST, quality DESC NULLS LAST, measured_at DESC NULLS LAST) = 1)
  WHERE quality BETWEEN 0 AND 10
  AND isfinite(alcohol)
  AND isfinite(sulphates)
  AND isfinite(ph)
  AND isfinite(density)
  AND isfinite(free_sulfur_dioxide)
  AND isfinite(total_sulfur_dioxide)
  AND isfinite(chlorides)
  AND isfinite(residual_sugar)
  AND isfinite(citric_acid)
  AND isfinite(volatile_acidity)
  AND isfinite(fixed_acidity)
)
SELECT 'alcohol' AS column_a, 'alcohol' AS column_b,
       CASE WHEN var_samp(alcohol::DOUBLE) > 0 AND var_samp(alcohol::DOUBLE) > 0 THEN 1.0::DOUBLE END AS correlation
FROM t
UNION ALL
SELECT 'alcohol' AS column_a, 'sulphates' AS column_b,
       CASE WHEN var_samp(alcohol::DOUBLE) > 0 AND var_samp(sulphates::DOUBLE) > 0 THEN corr(alcohol::DOUBLE, sulphates::DOUBLE) END AS correlation
FROM t
UNION ALL
SELECT 'alcohol' AS column_a, 'ph' AS column_b,
       CASE WHEN var_samp(alcohol::DOUBLE) > 0 AND var_samp(ph::DOUBLE) > 0 THEN corr(alcohol::DOUBLE, ph::DOUBLE) END AS correlation
FROM t
UNION ALL
SELECT 'alcohol' AS column_a, 'density' AS column_b,
       CASE WHEN var_samp(alcohol::DOUBLE) > 0 AND var_samp(density::DOUBLE) > 0 THEN corr(alcohol::DOUBLE, density::DOUBLE) END AS correlation
FROM t
UNION ALL
SELECT 'alcohol' AS column_a, 'free_sulfur_dioxide' AS column_b,
       CASE WHEN var_samp(alcohol::DOUBLE) > 0 AND var_samp(free_sulfur_dioxide::DOUBLE) > 0 THEN corr(alcohol::DOUBLE, free_sulfur_dioxide::DOUBLE) END AS correlation
FROM t
UNION ALL
SELECT 'alcohol' AS column_a, 'total_sulfur_dioxide' AS column_b,
       CASE WHEN var_samp(alcohol::DOUBLE) > 0 AND var_samp(total_sulfur_dioxide::DOUBLE) > 0 THEN corr(alcohol::DOUBLE, total_sulfur_dioxide::DOUBLE) END AS correlation
FROM t
UNION ALL
SELECT 'alcohol' AS column_a, 'chlorides' AS column_b,
       CASE WHEN var_samp(alcohol::DOUBLE) > 0 AND var_samp(chlorides::DOUBLE) > 0 THEN corr(alcohol::DOUBLE, chlorides::DOUBLE) END AS correlation
FROM t
UNION ALL
SELECT 'alcohol' AS column_a, 'residual_sugar' AS column_b,
       CASE WHEN var_samp(alcohol::DOUBLE) > 0 AND var_samp(residual_sugar::DOUBLE) > 0 THEN corr(alcohol::DOUBLE, residual_sugar::DOUBLE) END AS correlation
FROM t
UNION ALL
SELECT 'alcohol' AS column_a, 'citric_acid' AS column_b,
       CASE WHEN var_samp(alcohol::DOUBLE) > 0 AND var_samp(citric_acid::DOUBLE) > 0 THEN corr(alcohol::DOUBLE, citric_acid::DOUBLE) END AS correlation
FROM t
UNION ALL
SELECT 'alcohol' AS column_a, 'volatile_acidity' AS column_b,
       CASE WHEN var_samp(alcohol::DOUBLE) > 0 AND var_samp(volatile_acidity::DOUBLE) > 0 THEN corr(alcohol::DOUBLE, volatile_acidity::DOUBLE) END AS correlation
FROM t
UNION ALL
SELECT 'alcohol' AS column_a, 'fixed_acidity' AS column_b,
       CASE WHEN var_samp(alcohol::DOUBLE) > 0 AND var_samp(fixed_acidity::DOUBLE) > 0 THEN corr(alcohol::DOUBLE, fixed_acidity::DOUBLE) END AS correlation
FROM t
UNION ALL
SELECT 'alcohol' AS column_a, 'quality' AS column_b,
       CASE WHEN var_samp(alcohol::DOUBLE) > 0 AND var_samp(label::DOUBLE) > 0 THEN corr(alcohol::DOUBLE, label::DOUBLE) END AS correlation
FROM t
UNION ALL
SELECT 'sulphates' AS column_a, 'alcohol' AS column_b,
       CASE WHEN var_samp(sulphates::DOUBLE) > 0 AND var_samp(alcohol::DOUBLE) > 0 THEN corr(sulphates::DOUBLE, alcohol::DOUBLE) END AS correlation
FROM t
UNION ALL
SELECT 'sulphates' AS column_a, 'sulphates' AS column_b,
       CASE WHEN var_samp(sulphates::DOUBLE) > 0 AND var_samp(sulphates::DOUBLE) > 0 THEN 1.0::DOUBLE END AS correlation
FROM t
UNION ALL
SELECT 'sulphates' AS column_a, 'ph' AS column_b,
       CASE WHEN var_samp(sulphates::DOUBLE) > 0 AND var_samp(ph::DOUBLE) > 0 THEN corr(sulphates::DOUBLE, ph::DOUBLE) END AS correlation
FROM t
UNION ALL
SELECT 'sulphates' AS column_a, 'density' AS column_b,
       CASE WHEN var_samp(sulphates::DOUBLE) > 0 AND var_samp(density::DOUBLE) > 0 THEN corr(sulphates::DOUBLE, density::DOUBLE) END AS correlation
FROM t
UNION ALL
SELECT 'sulphates' AS column_a, 'free_sulfur_dioxide' AS column_b,
       CASE WHEN var_samp(sulphates::DOUBLE) > 0 AND var_samp(free_sulfur_dioxide::DOUBLE) > 0 THEN corr(sulphates::DOUBLE, free_sulfur_dioxide::DOUBLE) END AS correlation
FROM t
UNION ALL
SELECT 'sulphates' AS column_a, 'total_sulfur_dioxide' AS column_b,
       CASE WHEN var_samp(sulphates::DOUBLE) > 0 AND var_samp(total_sulfur_dioxide::DOUBLE) > 0 THEN corr(sulphates::DOUBLE, total_sulfur_dioxide::DOUBLE) END AS correlation
FROM t
UNION ALL
SELECT 'sulphates' AS column_a, 'chlorides' AS column_b,
       CASE WHEN var_samp(sulphates::DOUBLE) > 0 AND var_samp(chlorides::DOUBLE) > 0 THEN corr(sulphates::DOUBLE, chlorides::DOUBLE) END AS correlation
FROM t
UNION ALL
SELECT 'sulphates' AS column_a, 'residual_sugar' AS column_b,
       CASE WHEN var_samp(sulphates::DOUBLE) > 0 AND var_samp(residual_sugar::DOUBLE) > 0 THEN corr(sulphates::DOUBLE, residual_sugar::DOUBLE) END AS correlation
FROM t
UNION ALL
SELECT 'sulphates' AS column_a, 'citric_acid' AS column_b,
       CASE WHEN var_samp(sulphates::DOUBLE) > 0 AND var_samp(citric_acid::DOUBLE) > 0 THEN corr(sulphates::DOUBLE, citric_acid::DOUBLE) END AS correlation
FROM t
UNION ALL
SELECT 'sulphates' AS column_a, 'volatile_acidity' AS column_b,
       CASE WHEN var_samp(sulphates::DOUBLE) > 0 AND var_samp(volatile_acidity::DOUBLE) > 0 THEN corr(sulphates::DOUBLE, volatile_acidity::DOUBLE) END AS correlation
FROM t
UNION ALL
SELECT 'sulphates' AS column_a, 'fixed_acidity' AS column_b,
       CASE WHEN var_samp(sulphates::DOUBLE) > 0 AND var_samp(fixed_acidity::DOUBLE) > 0 THEN corr(sulphates::DOUBLE, fixed_acidity::DOUBLE) END AS correlation
FROM t
UNION ALL
SELECT 'sulphates' AS column_a, 'quality' AS column_b,
       CASE WHEN var_samp(sulphates::DOUBLE) > 0 AND var_samp(label::DOUBLE) > 0 THEN corr(sulphates::DOUBLE, label::DOUBLE) END AS correlation
FROM t
UNION ALL
SELECT 'ph' AS column_a, 'alcohol' AS column_b,
       CASE WHEN var_samp(ph::DOUBLE) > 0 AND var_samp(alcohol::DOUBLE) > 0 THEN corr(ph::DOUBLE, alcohol::DOUBLE) END AS correlation
FROM t
UNION ALL
SELECT 'ph' AS column_a, 'sulphates' AS column_b,
       CASE WHEN var_samp(ph::DOUBLE) > 0 AND var_samp(sulphates::DOUBLE) > 0 THEN corr(ph::DOUBLE, sulphates::DOUBLE) END AS correlation
FROM t
UNION ALL
SELECT 'ph' AS column_a, 'ph' AS column_b,
       CASE WHEN var_samp(ph::DOUBLE) > 0 AND var_samp(ph::DOUBLE) > 0 THEN 1.0::DOUBLE END AS correlation
FROM t
UNION ALL
SELECT 'ph' AS column_a, 'density' AS column_b,
       CASE WHEN var_samp(ph::DOUBLE) > 0 AND var_samp(density::DOUBLE) > 0 THEN corr(ph::DOUBLE, density::DOUBLE) END AS correlation
FROM t
UNION ALL
SELECT 'ph' AS column_a, 'free_sulfur_dioxide' AS column_b,
       CASE WHEN var_samp(ph::DOUBLE) > 0 AND var_samp(free_sulfur_dioxide::DOUBLE) > 0 THEN corr(ph::DOUBLE, free_sulfur_dioxide::DOUBLE) END AS correlation
FROM t
UNION ALL
SELECT 'ph' AS column_a, 'total_sulfur_dioxide' AS column_b,
       CASE WHEN var_samp(ph::DOUBLE) > 0 AND var_samp(total_sulfur_dioxide::DOUBLE) > 0 THEN corr(ph::DOUBLE, total_sulfur_dioxide::DOUBLE) END AS correlation
FROM t
UNION ALL
SELECT 'ph' AS column_a, 'chlorides' AS column_b,
       CASE WHEN var_samp(ph::DOUBLE) > 0 AND var_samp(chlorides::DOUBLE) > 0 THEN corr(ph::DOUBLE, chlorides::DOUBLE) END AS correlation
FROM t
UNION ALL
SELECT 'ph' AS column_a, 'residual_sugar' AS column_b,
       CASE WHEN var_samp(ph::DOUBLE) > 0 AND var_samp(residual_sugar::DOUBLE) > 0 THEN corr(ph::DOUBLE, residual_sugar::DOUBLE) END AS correlation
FROM t
UNION ALL
SELECT 'ph' AS column_a, 'citric_acid' AS column_b,
       CASE WHEN var_samp(ph::DOUBLE) > 0 AND var_samp(citric_acid::DOUBLE) > 0 THEN corr(ph::DOUBLE, citric_acid::DOUBLE) END AS correlation
FROM t
UNION ALL
SELECT 'ph' AS column_a, 'volatile_acidity' AS column_b,
       CASE WHEN var_samp(ph::DOUBLE) > 0 AND var_samp(volatile_acidity::DOUBLE) > 0 THEN corr(ph::DOUBLE, volatile_acidity::DOUBLE) END AS correlation
FROM t
UNION ALL
SELECT 'ph' AS column_a, 'fixed_acidity' AS column_b,
       CASE WHEN var_samp(ph::DOUBLE) > 0 AND var_samp(fixed_acidity::DOUBLE) > 0 THEN corr(ph::DOUBLE, fixed_acidity::DOUBLE) END AS correlation
FROM t
UNION ALL
SELECT 'ph' AS column_a, 'quality' AS column_b,
       CASE WHEN var_samp(ph::DOUBLE) > 0 AND var_samp(label::DOUBLE) > 0 THEN corr(ph::DOUBLE, label::DOUBLE) END AS correlation
FROM t
UNION ALL
SELECT 'density' AS column_a, 'alcohol' AS column_b,
       CASE WHEN var_samp(density::DOUBLE) > 0 AND var_samp(alcohol::DOUBLE) > 0 THEN corr(density::DOUBLE, alcohol::DOUBLE) END AS correlation
FROM t
UNION ALL
SELECT 'density' AS column_a, 'sulphates' AS column_b,
       CASE WHEN var_samp(density::DOUBLE) > 0 AND var_samp(sulphates::DOUBLE) > 0 THEN corr(density::DOUBLE, sulphates::DOUBLE) END AS correlation
FROM t
UNION ALL
SELECT 'density' AS column_a, 'ph' AS column_b,
       CASE WHEN var_samp(density::DOUBLE) > 0 AND var_samp(ph::DOUBLE) > 0 THEN corr(density::DOUBLE, ph::DOUBLE) END AS correlation
FROM t
UNION ALL
SELECT 'density' AS column_a, 'density' AS column_b,
       CASE WHEN var_samp(density::DOUBLE) > 0 AND var_samp(density::DOUBLE) > 0 THEN 1.0::DOUBLE END AS correlation
FROM t
UNION ALL
SELECT 'density' AS column_a, 'free_sulfur_dioxide' AS column_b,
       CASE WHEN var_samp(density::DOUBLE) > 0 AND var_samp(free_sulfur_dioxide::DOUBLE) > 0 THEN corr(density::DOUBLE, free_sulfur_dioxide::DOUBLE) END AS correlation
FROM t
UNION ALL
SELECT 'density' AS column_a, 'total_sulfur_dioxide' AS column_b,
       CASE WHEN var_samp(density::DOUBLE) > 0 AND var_samp(total_sulfur_dioxide::DOUBLE) > 0 THEN corr(density::DOUBLE, total_sulfur_dioxide::DOUBLE) END AS correlation
FROM t
UNION ALL
SELECT 'density' AS column_a, 'chlorides' AS column_b,
       CASE WHEN var_samp(density::DOUBLE) > 0 AND var_samp(chlorides::DOUBLE) > 0 THEN corr(density::DOUBLE, chlorides::DOUBLE) END AS correlation
FROM t
UNION ALL
SELECT 'density' AS column_a, 'residual_sugar' AS column_b,
       CASE WHEN var_samp(density::DOUBLE) > 0 AND var_samp(residual_sugar::DOUBLE) > 0 THEN corr(density::DOUBLE, residual_sugar::DOUBLE) END AS correlation
FROM t
UNION ALL
SELECT 'density' AS column_a, 'citric_acid' AS column_b,
       CASE WHEN var_samp(density::DOUBLE) > 0 AND var_samp(citric_acid::DOUBLE) > 0 THEN corr(density::DOUBLE, citric_acid::DOUBLE) END AS correlation
FROM t
UNION ALL
SELECT 'density' AS column_a, 'volatile_acidity' AS column_b,
       CASE WHEN var_samp(density::DOUBLE) > 0 AND var_samp(volatile_acidity::DOUBLE) > 0 THEN corr(density::DOUBLE, volatile_acidity::DOUBLE) END AS correlation
FROM t
UNION ALL
SELECT 'density' AS column_a, 'fixed_acidity' AS column_b,
       CASE WHEN var_samp(density::DOUBLE) > 0 AND var_samp(fixed_acidity::DOUBLE) > 0 THEN corr(density::DOUBLE, fixed_acidity::DOUBLE) END AS correlation
FROM t
UNION ALL
SELECT 'density' AS column_a, 'quality' AS column_b,
       CASE WHEN var_samp(density::DOUBLE) > 0 AND var_samp(label::DOUBLE) > 0 THEN corr(density::DOUBLE, label::DOUBLE) END AS correlation
FROM t
UNION ALL
SELECT 'free_sulfur_dioxide' AS column_a, 'alcohol' AS column_b,
       CASE WHEN var_samp(free_sulfur_dioxide::DOUBLE) > 0 AND var_samp(alcohol::DOUBLE) > 0 THEN corr(free_sulfur_dioxide::DOUBLE, alcohol::DOUBLE) END AS correlation
FROM t
UNION ALL
SELECT 'free_sulfur_dioxide' AS column_a, 'sulphates' AS column_b,
       CASE WHEN var_samp(free_sulfur_dioxide::DOUBLE) > 0 AND var_samp(sulphates::DOUBLE) > 0 THEN corr(free_sulfur_dioxide::DOUBLE, sulphates::DOUBLE) END AS correlation
FROM t
UNION ALL
SELECT 'free_sulfur_dioxide' AS column_a, 'ph' AS column_b,
       CASE WHEN var_samp(free_sulfur_dioxide::DOUBLE) > 0 AND var_samp(ph::DOUBLE) > 0 THEN corr(free_sulfur_dioxide::DOUBLE, ph::DOUBLE) END AS correlation
FROM t
UNION ALL
SELECT 'free_sulfur_dioxide' AS column_a, 'density' AS column_b,
       CASE WHEN var_samp(free_sulfur_dioxide::DOUBLE) > 0 AND var_samp(density::DOUBLE) > 0 THEN corr(free_sulfur_dioxide::DOUBLE, density::DOUBLE) END AS correlation
FROM t
UNION ALL
SELECT 'free_sulfur_dioxide' AS column_a, 'free_sulfur_dioxide' AS column_b,
       CASE WHEN var_samp(free_sulfur_dioxide::DOUBLE) > 0 AND var_samp(free_sulfur_dioxide::DOUBLE) > 0 THEN 1.0::DOUBLE END AS correlation
FROM t
UNION ALL
SELECT 'free_sulfur_dioxide' AS column_a, 'total_sulfur_dioxide' AS column_b,
       CASE WHEN var_samp(free_sulfur_dioxide::DOUBLE) > 0 AND var_samp(total_sulfur_dioxide::DOUBLE) > 0 THEN corr(free_sulfur_dioxide::DOUBLE, total_sulfur_dioxide::DOUBLE) END AS correlation
FROM t
UNION ALL
SELECT 'free_sulfur_dioxide' AS column_a, 'chlorides' AS column_b,
       CASE WHEN var_samp(free_sulfur_dioxide::DOUBLE) > 0 AND var_samp(chlorides::DOUBLE) > 0 THEN corr(free_sulfur_dioxide::DOUBLE, chlorides::DOUBLE) END AS correlation
FROM t
UNION ALL
SELECT 'free_sulfur_dioxide' AS column_a, 'residual_sugar' AS column_b,
       CASE WHEN var_samp(free_sulfur_dioxide::DOUBLE) > 0 AND var_samp(residual_sugar::DOUBLE) > 0 THEN corr(free_sulfur_dioxide::DOUBLE, residual_sugar::DOUBLE) END AS correlation
FROM t
UNION ALL
SELECT 'free_sulfur_dioxide' AS column_a, 'citric_acid' AS column_b,
       CASE WHEN var_samp(free_sulfur_dioxide::DOUBLE) > 0 AND var_samp(citric_acid::DOUBLE) > 0 THEN corr(free_sulfur_dioxide::DOUBLE, citric_acid::DOUBLE) END AS correlation
FROM t
UNION ALL
SELECT 'free_sulfur_dioxide' AS column_a, 'volatile_acidity' AS column_b,
       CASE WHEN var_samp(free_sulfur_dioxide::DOUBLE) > 0 AND var_samp(volatile_acidity::DOUBLE) > 0 THEN corr(free_sulfur_dioxide::DOUBLE, volatile_acidity::DOUBLE) END AS correlation
FROM t
UNION ALL
SELECT 'free_sulfur_dioxide' AS column_a, 'fixed_acidity' AS column_b,
       CASE WHEN var_samp(free_sulfur_dioxide::DOUBLE) > 0 AND var_samp(fixed_acidity::DOUBLE) > 0 THEN corr(free_sulfur_dioxide::DOUBLE, fixed_acidity::DOUBLE) END AS correlation
FROM t
UNION ALL
SELECT 'free_sulfur_dioxide' AS column_a, 'quality' AS column_b,
       CASE WHEN var_samp(free_sulfur_dioxide::DOUBLE) > 0 AND var_samp(label::DOUBLE) > 0 THEN corr(free_sulfur_dioxide::DOUBLE, label::DOUBLE) END AS correlation
FROM t
UNION ALL
SELECT 'total_sulfur_dioxide' AS column_a, 'alcohol' AS column_b,
       CASE WHEN var_samp(total_sulfur_dioxide::DOUBLE) > 0 AND var_samp(alcohol::DOUBLE) > 0 THEN corr(total_sulfur_dioxide::DOUBLE, alcohol::DOUBLE) END AS correlation
FROM t
UNION ALL
SELECT 'total_sulfur_dioxide' AS column_a, 'sulphates' AS column_b,
       CASE WHEN var_samp(total_sulfur_dioxide::DOUBLE) > 0 AND var_samp(sulphates::DOUBLE) > 0 THEN corr(total_sulfur_dioxide::DOUBLE, sulphates::DOUBLE) END AS correlation
FROM t
UNION ALL
SELECT 'total_sulfur_dioxide' AS column_a, 'ph' AS column_b,
       CASE WHEN var_samp(total_sulfur_dioxide::DOUBLE) > 0 AND var_samp(ph::DOUBLE) > 0 THEN corr(total_sulfur_dioxide::DOUBLE, ph::DOUBLE) END AS correlation
FROM t
UNION ALL
SELECT 'total_sulfur_dioxide' AS column_a, 'density' AS column_b,
       CASE WHEN var_samp(total_sulfur_dioxide::DOUBLE) > 0 AND var_samp(density::DOUBLE) > 0 THEN corr(total_sulfur_dioxide::DOUBLE, density::DOUBLE) END AS correlation
FROM t
UNION ALL
SELECT 'total_sulfur_dioxide' AS column_a, 'free_sulfur_dioxide' AS column_b,
       CASE WHEN var_samp(total_sulfur_dioxide::DOUBLE) > 0 AND var_samp(free_sulfur_dioxide::DOUBLE) > 0 THEN corr(total_sulfur_dioxide::DOUBLE, free_sulfur_dioxide::DOUBLE) END AS correlation
FROM t
UNION ALL
SELECT 'total_sulfur_dioxide' AS column_a, 'total_sulfur_dioxide' AS column_b,
       CASE WHEN var_samp(total_sulfur_dioxide::DOUBLE) > 0 AND var_samp(total_sulfur_dioxide::DOUBLE) > 0 THEN 1.0::DOUBLE END AS correlation
FROM t
UNION ALL
SELECT 'total_sulfur_dioxide' AS column_a, 'chlorides' AS column_b,
       CASE WHEN var_samp(total_sulfur_dioxide::DOUBLE) > 0 AND var_samp(chlorides::DOUBLE) > 0 THEN corr(total_sulfur_dioxide::DOUBLE, chlorides::DOUBLE) END AS correlation
FROM t
UNION ALL
SELECT 'total_sulfur_dioxide' AS column_a, 'residual_sugar' AS column_b,
       CASE WHEN var_samp(total_sulfur_dioxide::DOUBLE) > 0 AND var_samp(residual_sugar::DOUBLE) > 0 THEN corr(total_sulfur_dioxide::DOUBLE, residual_sugar::DOUBLE) END AS correlation
FROM t
UNION ALL
SELECT 'total_sulfur_dioxide' AS column_a, 'citric_acid' AS column_b,
       CASE WHEN var_samp(total_sulfur_dioxide::DOUBLE) > 0 AND var_samp(citric_acid::DOUBLE) > 0 THEN corr(total_sulfur_dioxide::DOUBLE, citric_acid::DOUBLE) END AS correlation
FROM t
UNION ALL
SELECT 'total_sulfur_dioxide' AS column_a, 'volatile_acidity' AS column_b,
       CASE WHEN var_samp(total_sulfur_dioxide::DOUBLE) > 0 AND var_samp(volatile_acidity::DOUBLE) > 0 THEN corr(total_sulfur_dioxide::DOUBLE, volatile_acidity::DOUBLE) END AS correlation
FROM t
UNION ALL
SELECT 'total_sulfur_dioxide' AS column_a, 'fixed_acidity' AS column_b,
       CASE WHEN var_samp(total_sulfur_dioxide::DOUBLE) > 0 AND var_samp(fixed_acidity::DOUBLE) > 0 THEN corr(total_sulfur_dioxide::DOUBLE, fixed_acidity::DOUBLE) END AS correlation
FROM t
UNION ALL
SELECT 'total_sulfur_dioxide' AS column_a, 'quality' AS column_b,
       CASE WHEN var_samp(total_sulfur_dioxide::DOUBLE) > 0 AND var_samp(label::DOUBLE) > 0 THEN corr(total_sulfur_dioxide::DOUBLE, label::DOUBLE) END AS correlation
FROM t
UNION ALL
SELECT 'chlorides' AS column_a, 'alcohol' AS column_b,
       CASE WHEN var_samp(chlorides::DOUBLE) > 0 AND var_samp(alcohol::DOUBLE) > 0 THEN corr(chlorides::DOUBLE, alcohol::DOUBLE) END AS correlation
FROM t
UNION ALL
SELECT 'chlorides' AS column_a, 'sulphates' AS column_b,
       CASE WHEN var_samp(chlorides::DOUBLE) > 0 AND var_samp(sulphates::DOUBLE) > 0 THEN corr(chlorides::DOUBLE, sulphates::DOUBLE) END AS correlation
FROM t
UNION ALL
SELECT 'chlorides' AS column_a, 'ph' AS column_b,
       CASE WHEN var_samp(chlorides::DOUBLE) > 0 AND var_samp(ph::DOUBLE) > 0 THEN corr(chlorides::DOUBLE, ph::DOUBLE) END AS correlation
FROM t
UNION ALL
SELECT 'chlorides' AS column_a, 'density' AS column_b,
       CASE WHEN var_samp(chlorides::DOUBLE) > 0 AND var_samp(density::DOUBLE) > 0 THEN corr(chlorides::DOUBLE, density::DOUBLE) END AS correlation
FROM t
UNION ALL
SELECT 'chlorides' AS column_a, 'free_sulfur_dioxide' AS column_b,
       CASE WHEN var_samp(chlorides::DOUBLE) > 0 AND var_samp(free_sulfur_dioxide::DOUBLE) > 0 THEN corr(chlorides::DOUBLE, free_sulfur_dioxide::DOUBLE) END AS correlation
FROM t
UNION ALL
SELECT 'chlorides' AS column_a, 'total_sulfur_dioxide' AS column_b,
       CASE WHEN var_samp(chlorides::DOUBLE) > 0 AND var_samp(total_sulfur_dioxide::DOUBLE) > 0 THEN corr(chlorides::DOUBLE, total_sulfur_dioxide::DOUBLE) END AS correlation
FROM t
UNION ALL
SELECT 'chlorides' AS column_a, 'chlorides' AS column_b,
       CASE WHEN var_samp(chlorides::DOUBLE) > 0 AND var_samp(chlorides::DOUBLE) > 0 THEN 1.0::DOUBLE END AS correlation
FROM t
UNION ALL
SELECT 'chlorides' AS column_a, 'residual_sugar' AS column_b,
       CASE WHEN var_samp(chlorides::DOUBLE) > 0 AND var_samp(residual_sugar::DOUBLE) > 0 THEN corr(chlorides::DOUBLE, residual_sugar::DOUBLE) END AS correlation
FROM t
UNION ALL
SELECT 'chlorides' AS column_a, 'citric_acid' AS column_b,
       CASE WHEN var_samp(chlorides::DOUBLE) > 0 AND var_samp(citric_acid::DOUBLE) > 0 THEN corr(chlorides::DOUBLE, citric_acid::DOUBLE) END AS correlation
FROM t
UNION ALL
SELECT 'chlorides' AS column_a, 'volatile_acidity' AS column_b,
       CASE WHEN var_samp(chlorides::DOUBLE) > 0 AND var_samp(volatile_acidity::DOUBLE) > 0 THEN corr(chlorides::DOUBLE, volatile_acidity::DOUBLE) END AS correlation
FROM t
UNION ALL
SELECT 'chlorides' AS column_a, 'fixed_acidity' AS column_b,
       CASE WHEN var_samp(chlorides::DOUBLE) > 0 AND var_samp(fixed_acidity::DOUBLE) > 0 THEN corr(chlorides::DOUBLE, fixed_acidity::DOUBLE) END AS correlation
FROM t
UNION ALL
SELECT 'chlorides' AS column_a, 'quality' AS column_b,
       CASE WHEN var_samp(chlorides::DOUBLE) > 0 AND var_samp(label::DOUBLE) > 0 THEN corr(chlorides::DOUBLE, label::DOUBLE) END AS correlation
FROM t
UNION ALL
SELECT 'residual_sugar' AS column_a, 'alcohol' AS column_b,
       CASE WHEN var_samp(residual_sugar::DOUBLE) > 0 AND var_samp(alcohol::DOUBLE) > 0 THEN corr(residual_sugar::DOUBLE, alcohol::DOUBLE) END AS correlation
FROM t
UNION ALL
SELECT 'residual_sugar' AS column_a, 'sulphates' AS column_b,
       CASE WHEN var_samp(residual_sugar::DOUBLE) > 0 AND var_samp(sulphates::DOUBLE) > 0 THEN corr(residual_sugar::DOUBLE, sulphates::DOUBLE) END AS correlation
FROM t
UNION ALL
SELECT 'residual_sugar' AS column_a, 'ph' AS column_b,
       CASE WHEN var_samp(residual_sugar::DOUBLE) > 0 AND var_samp(ph::DOUBLE) > 0 THEN corr(residual_sugar::DOUBLE, ph::DOUBLE) END AS correlation
FROM t
UNION ALL
SELECT 'residual_sugar' AS column_a, 'density' AS column_b,
       CASE WHEN var_samp(residual_sugar::DOUBLE) > 0 AND var_samp(density::DOUBLE) > 0 THEN corr(residual_sugar::DOUBLE, density::DOUBLE) END AS correlation
FROM t
UNION ALL
SELECT 'residual_sugar' AS column_a, 'free_sulfur_dioxide' AS column_b,
       CASE WHEN var_samp(residual_sugar::DOUBLE) > 0 AND var_samp(free_sulfur_dioxide::DOUBLE) > 0 THEN corr(residual_sugar::DOUBLE, free_sulfur_dioxide::DOUBLE) END AS correlation
FROM t
UNION ALL
SELECT 'residual_sugar' AS column_a, 'total_sulfur_dioxide' AS column_b,
       CASE WHEN var_samp(residual_sugar::DOUBLE) > 0 AND var_samp(total_sulfur_dioxide::DOUBLE) > 0 THEN corr(residual_sugar::DOUBLE, total_sulfur_dioxide::DOUBLE) END AS correlation
FROM t
UNION ALL
SELECT 'residual_sugar' AS column_a, 'chlorides' AS column_b,
       CASE WHEN var_samp(residual_sugar::DOUBLE) > 0 AND var_samp(chlorides::DOUBLE) > 0 THEN corr(residual_sugar::DOUBLE, chlorides::DOUBLE) END AS correlation
FROM t
UNION ALL
SELECT 'residual_sugar' AS column_a, 'residual_sugar' AS column_b,
       CASE WHEN var_samp(residual_sugar::DOUBLE) > 0 AND var_samp(residual_sugar::DOUBLE) > 0 THEN 1.0::DOUBLE END AS correlation
FROM t
UNION ALL
SELECT 'residual_sugar' AS column_a, 'citric_acid' AS column_b,
       CASE WHEN var_samp(residual_sugar::DOUBLE) > 0 AND var_samp(citric_acid::DOUBLE) > 0 THEN corr(residual_sugar::DOUBLE, citric_acid::DOUBLE) END AS correlation
FROM t
UNION ALL
SELECT 'residual_sugar' AS column_a, 'volatile_acidity' AS column_b,
       CASE WHEN var_samp(residual_sugar::DOUBLE) > 0 AND var_samp(volatile_acidity::DOUBLE) > 0 THEN corr(residual_sugar::DOUBLE, volatile_acidity::DOUBLE) END AS correlation
FROM t
UNION ALL
SELECT 'residual_sugar' AS column_a, 'fixed_acidity' AS column_b,
       CASE WHEN var_samp(residual_sugar::DOUBLE) > 0 AND var_samp(fixed_acidity::DOUBLE) > 0 THEN corr(residual_sugar::DOUBLE, fixed_acidity::DOUBLE) END AS correlation
FROM t
UNION ALL
SELECT 'residual_sugar' AS column_a, 'quality' AS column_b,
       CASE WHEN var_samp(residual_sugar::DOUBLE) > 0 AND var_samp(label::DOUBLE) > 0 THEN corr(residual_sugar::DOUBLE, label::DOUBLE) END AS correlation
FROM t
UNION ALL
SELECT 'citric_acid' AS column_a, 'alcohol' AS column_b,
       CASE WHEN var_samp(citric_acid::DOUBLE) > 0 AND var_samp(alcohol::DOUBLE) > 0 THEN corr(citric_acid::DOUBLE, alcohol::DOUBLE) END AS correlation
FROM t
UNION ALL
SELECT 'citric_acid' AS column_a, 'sulphates' AS column_b,
       CASE WHEN var_samp(citric_acid::DOUBLE) > 0 AND var_samp(sulphates::DOUBLE) > 0 THEN corr(citric_acid::DOUBLE, sulphates::DOUBLE) END AS correlation
FROM t
UNION ALL
SELECT 'citric_acid' AS column_a, 'ph' AS column_b,
       CASE WHEN var_samp(citric_acid::DOUBLE) > 0 AND var_samp(ph::DOUBLE) > 0 THEN corr(citric_acid::DOUBLE, ph::DOUBLE) END AS correlation
FROM t
UNION ALL
SELECT 'citric_acid' AS column_a, 'density' AS column_b,
       CASE WHEN var_samp(citric_acid::DOUBLE) > 0 AND var_samp(density::DOUBLE) > 0 THEN corr(citric_acid::DOUBLE, density::DOUBLE) END AS correlation
FROM t
UNION ALL
SELECT 'citric_acid' AS column_a, 'free_sulfur_dioxide' AS column_b,
       CASE WHEN var_samp(citric_acid::DOUBLE) > 0 AND var_samp(free_sulfur_dioxide::DOUBLE) > 0 THEN corr(citric_acid::DOUBLE, free_sulfur_dioxide::DOUBLE) END AS correlation
FROM t
UNION ALL
SELECT 'citric_acid' AS column_a, 'total_sulfur_dioxide' AS column_b,
       CASE WHEN var_samp(citric_acid::DOUBLE) > 0 AND var_samp(total_sulfur_dioxide::DOUBLE) > 0 THEN corr(citric_acid::DOUBLE, total_sulfur_dioxide::DOUBLE) END AS correlation
FROM t
UNION ALL
SELECT 'citric_acid' AS column_a, 'chlorides' AS column_b,
       CASE WHEN var_samp(citric_acid::DOUBLE) > 0 AND var_samp(chlorides::DOUBLE) > 0 THEN corr(citric_acid::DOUBLE, chlorides::DOUBLE) END AS correlation
FROM t
UNION ALL
SELECT 'citric_acid' AS column_a, 'residual_sugar' AS column_b,
       CASE WHEN var_samp(citric_acid::DOUBLE) > 0 AND var_samp(residual_sugar::DOUBLE) > 0 THEN corr(citric_acid::DOUBLE, residual_sugar::DOUBLE) END AS correlation
FROM t
UNION ALL
SELECT 'citric_acid' AS column_a, 'citric_acid' AS column_b,
       CASE WHEN var_samp(citric_acid::DOUBLE) > 0 AND var_samp(citric_acid::DOUBLE) > 0 THEN 1.0::DOUBLE END AS correlation
FROM t
UNION ALL
SELECT 'citric_acid' AS column_a, 'volatile_acidity' AS column_b,
       CASE WHEN var_samp(citric_acid::DOUBLE) > 0 AND var_samp(volatile_acidity::DOUBLE) > 0 THEN corr(citric_acid::DOUBLE, volatile_acidity::DOUBLE) END AS correlation
FROM t
UNION ALL
SELECT 'citric_acid' AS column_a, 'fixed_acidity' AS column_b,
       CASE WHEN var_samp(citric_acid::DOUBLE) > 0 AND var_samp(fixed_acidity::DOUBLE) > 0 THEN corr(citric_acid::DOUBLE, fixed_acidity::DOUBLE) END AS correlation
FROM t
UNION ALL
SELECT 'citric_acid' AS column_a, 'quality' AS column_b,
       CASE WHEN var_samp(citric_acid::DOUBLE) > 0 AND var_samp(label::DOUBLE) > 0 THEN corr(citric_acid::DOUBLE, label::DOUBLE) END AS correlation
FROM t
UNION ALL
SELECT 'volatile_acidity' AS column_a, 'alcohol' AS column_b,
       CASE WHEN var_samp(volatile_acidity::DOUBLE) > 0 AND var_samp(alcohol::DOUBLE) > 0 THEN corr(volatile_acidity::DOUBLE, alcohol::DOUBLE) END AS correlation
FROM t
UNION ALL
SELECT 'volatile_acidity' AS column_a, 'sulphates' AS column_b,
       CASE WHEN var_samp(volatile_acidity::DOUBLE) > 0 AND var_samp(sulphates::DOUBLE) > 0 THEN corr(volatile_acidity::DOUBLE, sulphates::DOUBLE) END AS correlation
FROM t
UNION ALL
SELECT 'volatile_acidity' AS column_a, 'ph' AS column_b,
       CASE WHEN var_samp(volatile_acidity::DOUBLE) > 0 AND var_samp(ph::DOUBLE) > 0 THEN corr(volatile_acidity::DOUBLE, ph::DOUBLE) END AS correlation
FROM t
UNION ALL
SELECT 'volatile_acidity' AS column_a, 'density' AS column_b,
       CASE WHEN var_samp(volatile_acidity::DOUBLE) > 0 AND var_samp(density::DOUBLE) > 0 THEN corr(volatile_acidity::DOUBLE, density::DOUBLE) END AS correlation
FROM t
UNION ALL
SELECT 'volatile_acidity' AS column_a, 'free_sulfur_dioxide' AS column_b,
       CASE WHEN var_samp(volatile_acidity::DOUBLE) > 0 AND var_samp(free_sulfur_dioxide::DOUBLE) > 0 THEN corr(volatile_acidity::DOUBLE, free_sulfur_dioxide::DOUBLE) END AS correlation
FROM t
UNION ALL
SELECT 'volatile_acidity' AS column_a, 'total_sulfur_dioxide' AS column_b,
       CASE WHEN var_samp(volatile_acidity::DOUBLE) > 0 AND var_samp(total_sulfur_dioxide::DOUBLE) > 0 THEN corr(volatile_acidity::DOUBLE, total_sulfur_dioxide::DOUBLE) END AS correlation
FROM t
UNION ALL
SELECT 'volatile_acidity' AS column_a, 'chlorides' AS column_b,
       CASE WHEN var_samp(volatile_acidity::DOUBLE) > 0 AND var_samp(chlorides::DOUBLE) > 0 THEN corr(volatile_acidity::DOUBLE, chlorides::DOUBLE) END AS correlation
FROM t
UNION ALL
SELECT 'volatile_acidity' AS column_a, 'residual_sugar' AS column_b,
       CASE WHEN var_samp(volatile_acidity::DOUBLE) > 0 AND var_samp(residual_sugar::DOUBLE) > 0 THEN corr(volatile_acidity::DOUBLE, residual_sugar::DOUBLE) END AS correlation
FROM t
UNION ALL
SELECT 'volatile_acidity' AS column_a, 'citric_acid' AS column_b,
       CASE WHEN var_samp(volatile_acidity::DOUBLE) > 0 AND var_samp(citric_acid::DOUBLE) > 0 THEN corr(volatile_acidity::DOUBLE, citric_acid::DOUBLE) END AS correlation
FROM t
UNION ALL
SELECT 'volatile_acidity' AS column_a, 'volatile_acidity' AS column_b,
       CASE WHEN var_samp(volatile_acidity::DOUBLE) > 0 AND var_samp(volatile_acidity::DOUBLE) > 0 THEN 1.0::DOUBLE END AS correlation
FROM t
UNION ALL
SELECT 'volatile_acidity' AS column_a, 'fixed_acidity' AS column_b,
       CASE WHEN var_samp(volatile_acidity::DOUBLE) > 0 AND var_samp(fixed_acidity::DOUBLE) > 0 THEN corr(volatile_acidity::DOUBLE, fixed_acidity::DOUBLE) END AS correlation
FROM t
UNION ALL
SELECT 'volatile_acidity' AS column_a, 'quality' AS column_b,
       CASE WHEN var_samp(volatile_acidity::DOUBLE) > 0 AND var_samp(label::DOUBLE) > 0 THEN corr(volatile_acidity::DOUBLE, label::DOUBLE) END AS correlation
FROM t
UNION ALL
SELECT 'fixed_acidity' AS column_a, 'alcohol' AS column_b,
       CASE WHEN var_samp(fixed_acidity::DOUBLE) > 0 AND var_samp(alcohol::DOUBLE) > 0 THEN corr(fixed_acidity::DOUBLE, alcohol::DOUBLE) END AS correlation
FROM t
UNION ALL
SELECT 'fixed_acidity' AS column_a, 'sulphates' AS column_b,
       CASE WHEN var_samp(fixed_acidity::DOUBLE) > 0 AND var_samp(sulphates::DOUBLE) > 0 THEN corr(fixed_acidity::DOUBLE, sulphates::DOUBLE) END AS correlation
FROM t
UNION ALL
SELECT 'fixed_acidity' AS column_a, 'ph' AS column_b,
       CASE WHEN var_samp(fixed_acidity::DOUBLE) > 0 AND var_samp(ph::DOUBLE) > 0 THEN corr(fixed_acidity::DOUBLE, ph::DOUBLE) END AS correlation
FROM t
UNION ALL
SELECT 'fixed_acidity' AS column_a, 'density' AS column_b,
       CASE WHEN var_samp(fixed_acidity::DOUBLE) > 0 AND var_samp(density::DOUBLE) > 0 THEN corr(fixed_acidity::DOUBLE, density::DOUBLE) END AS correlation
FROM t
UNION ALL
SELECT 'fixed_acidity' AS column_a, 'free_sulfur_dioxide' AS column_b,
       CASE WHEN var_samp(fixed_acidity::DOUBLE) > 0 AND var_samp(free_sulfur_dioxide::DOUBLE) > 0 THEN corr(fixed_acidity::DOUBLE, free_sulfur_dioxide::DOUBLE) END AS correlation
FROM t
UNION ALL
SELECT 'fixed_acidity' AS column_a, 'total_sulfur_dioxide' AS column_b,
       CASE WHEN var_samp(fixed_acidity::DOUBLE) > 0 AND var_samp(total_sulfur_dioxide::DOUBLE) > 0 THEN corr(fixed_acidity::DOUBLE, total_sulfur_dioxide::DOUBLE) END AS correlation
FROM t
UNION ALL
SELECT 'fixed_acidity' AS column_a, 'chlorides' AS column_b,
       CASE WHEN var_samp(fixed_acidity::DOUBLE) > 0 AND var_samp(chlorides::DOUBLE) > 0 THEN corr(fixed_acidity::DOUBLE, chlorides::DOUBLE) END AS correlation
FROM t
UNION ALL
SELECT 'fixed_acidity' AS column_a, 'residual_sugar' AS column_b,
       CASE WHEN var_samp(fixed_acidity::DOUBLE) > 0 AND var_samp(residual_sugar::DOUBLE) > 0 THEN corr(fixed_acidity::DOUBLE, residual_sugar::DOUBLE) END AS correlation
FROM t
UNION ALL
SELECT 'fixed_acidity' AS column_a, 'citric_acid' AS column_b,
       CASE WHEN var_samp(fixed_acidity::DOUBLE) > 0 AND var_samp(citric_acid::DOUBLE) > 0 THEN corr(fixed_acidity::DOUBLE, citric_acid::DOUBLE) END AS correlation
FROM t
UNION ALL
SELECT 'fixed_acidity' AS column_a, 'volatile_acidity' AS column_b,
       CASE WHEN var_samp(fixed_acidity::DOUBLE) > 0 AND var_samp(volatile_acidity::DOUBLE) > 0 THEN corr(fixed_acidity::DOUBLE, volatile_acidity::DOUBLE) END AS correlation
FROM t
UNION ALL
SELECT 'fixed_acidity' AS column_a, 'fixed_acidity' AS column_b,
       CASE WHEN var_samp(fixed_acidity::DOUBLE) > 0 AND var_samp(fixed_acidity::DOUBLE) > 0 THEN 1.0::DOUBLE END AS correlation
FROM t
UNION ALL
SELECT 'fixed_acidity' AS column_a, 'quality' AS column_b,
       CASE WHEN var_samp(fixed_acidity::DOUBLE) > 0 AND var_samp(label::DOUBLE) > 0 THEN corr(fixed_acidity::DOUBLE, label::DOUBLE) END AS correlation
FROM t
UNION ALL
SELECT 'quality' AS column_a, 'alcohol' AS column_b,
       CASE WHEN var_samp(label::DOUBLE) > 0 AND var_samp(alcohol::DOUBLE) > 0 THEN corr(label::DOUBLE, alcohol::DOUBLE) END AS correlation
FROM t
UNION ALL
SELECT 'quality' AS column_a, 'sulphates' AS column_b,
       CASE WHEN var_samp(label::DOUBLE) > 0 AND var_samp(sulphates::DOUBLE) > 0 THEN corr(label::DOUBLE, sulphates::DOUBLE) END AS correlation
FROM t
UNION ALL
SELECT 'quality' AS column_a, 'ph' AS column_b,
       CASE WHEN var_samp(label::DOUBLE) > 0 AND var_samp(ph::DOUBLE) > 0 THEN corr(label::DOUBLE, ph::DOUBLE) END AS correlation
FROM t
UNION ALL
SELECT 'quality' AS column_a, 'density' AS column_b,
       CASE WHEN var_samp(label::DOUBLE) > 0 AND var_samp(density::DOUBLE) > 0 THEN corr(label::DOUBLE, density::DOUBLE) END AS correlation
FROM t
UNION ALL
SELECT 'quality' AS column_a, 'free_sulfur_dioxide' AS column_b,
       CASE WHEN var_samp(label::DOUBLE) > 0 AND var_samp(free_sulfur_dioxide::DOUBLE) > 0 THEN corr(label::DOUBLE, free_sulfur_dioxide::DOUBLE) END AS correlation
FROM t
UNION ALL
SELECT 'quality' AS column_a, 'total_sulfur_dioxide' AS column_b,
       CASE WHEN var_samp(label::DOUBLE) > 0 AND var_samp(total_sulfur_dioxide::DOUBLE) > 0 THEN corr(label::DOUBLE, total_sulfur_dioxide::DOUBLE) END AS correlation
FROM t
UNION ALL
SELECT 'quality' AS column_a, 'chlorides' AS column_b,
       CASE WHEN var_samp(label::DOUBLE) > 0 AND var_samp(chlorides::DOUBLE) > 0 THEN corr(label::DOUBLE, chlorides::DOUBLE) END AS correlation
FROM t
UNION ALL
SELECT 'quality' AS column_a, 'residual_sugar' AS column_b,
       CASE WHEN var_samp(label::DOUBLE) > 0 AND var_samp(residual_sugar::DOUBLE) > 0 THEN corr(label::DOUBLE, residual_sugar::DOUBLE) END AS correlation
FROM t
UNION ALL
SELECT 'quality' AS column_a, 'citric_acid' AS column_b,
       CASE WHEN var_samp(label::DOUBLE) > 0 AND var_samp(citric_acid::DOUBLE) > 0 THEN corr(label::DOUBLE, citric_acid::DOUBLE) END AS correlation
FROM t
UNION ALL
SELECT 'quality' AS column_a, 'volatile_acidity' AS column_b,
       CASE WHEN var_samp(label::DOUBLE) > 0 AND var_samp(volatile_acidity::DOUBLE) > 0 THEN corr(label::DOUBLE, volatile_acidity::DOUBLE) END AS correlation
FROM t
UNION ALL
SELECT 'quality' AS column_a, 'fixed_acidity' AS column_b,
       CASE WHEN var_samp(label::DOUBLE) > 0 AND var_samp(fixed_acidity::DOUBLE) > 0 THEN corr(label::DOUBLE, fixed_acidity::DOUBLE) END AS correlation
FROM t
UNION ALL
SELECT 'quality' AS column_a, 'quality' AS column_b,
       CASE WHEN var_samp(label::DOUBLE) > 0 AND var_samp(label::DOUBLE) > 0 THEN 1.0::DOUBLE END AS correlation
FROM t
