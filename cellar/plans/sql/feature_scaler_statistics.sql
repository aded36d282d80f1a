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
SELECT 'alcohol' AS feature, 0 AS position, count(*)::BIGINT AS n,
       avg(alcohol::DOUBLE) AS mean, stddev_samp(alcohol::DOUBLE) AS stddev,
       min(alcohol::DOUBLE) AS min_value, max(alcohol::DOUBLE) AS max_value, max(abs(alcohol::DOUBLE)) AS max_abs
FROM t
UNION ALL
SELECT 'sulphates' AS feature, 1 AS position, count(*)::BIGINT AS n,
       avg(sulphates::DOUBLE) AS mean, stddev_samp(sulphates::DOUBLE) AS stddev,
       min(sulphates::DOUBLE) AS min_value, max(sulphates::DOUBLE) AS max_value, max(abs(sulphates::DOUBLE)) AS max_abs
FROM t
UNION ALL
SELECT 'ph' AS feature, 2 AS position, count(*)::BIGINT AS n,
       avg(ph::DOUBLE) AS mean, stddev_samp(ph::DOUBLE) AS stddev,
       min(ph::DOUBLE) AS min_value, max(ph::DOUBLE) AS max_value, max(abs(ph::DOUBLE)) AS max_abs
FROM t
UNION ALL
SELECT 'density' AS feature, 3 AS position, count(*)::BIGINT AS n,
       avg(density::DOUBLE) AS mean, stddev_samp(density::DOUBLE) AS stddev,
       min(density::DOUBLE) AS min_value, max(density::DOUBLE) AS max_value, max(abs(density::DOUBLE)) AS max_abs
FROM t
UNION ALL
SELECT 'free_sulfur_dioxide' AS feature, 4 AS position, count(*)::BIGINT AS n,
       avg(free_sulfur_dioxide::DOUBLE) AS mean, stddev_samp(free_sulfur_dioxide::DOUBLE) AS stddev,
       min(free_sulfur_dioxide::DOUBLE) AS min_value, max(free_sulfur_dioxide::DOUBLE) AS max_value, max(abs(free_sulfur_dioxide::DOUBLE)) AS max_abs
FROM t
UNION ALL
SELECT 'total_sulfur_dioxide' AS feature, 5 AS position, count(*)::BIGINT AS n,
       avg(total_sulfur_dioxide::DOUBLE) AS mean, stddev_samp(total_sulfur_dioxide::DOUBLE) AS stddev,
       min(total_sulfur_dioxide::DOUBLE) AS min_value, max(total_sulfur_dioxide::DOUBLE) AS max_value, max(abs(total_sulfur_dioxide::DOUBLE)) AS max_abs
FROM t
UNION ALL
SELECT 'chlorides' AS feature, 6 AS position, count(*)::BIGINT AS n,
       avg(chlorides::DOUBLE) AS mean, stddev_samp(chlorides::DOUBLE) AS stddev,
       min(chlorides::DOUBLE) AS min_value, max(chlorides::DOUBLE) AS max_value, max(abs(chlorides::DOUBLE)) AS max_abs
FROM t
UNION ALL
SELECT 'residual_sugar' AS feature, 7 AS position, count(*)::BIGINT AS n,
       avg(residual_sugar::DOUBLE) AS mean, stddev_samp(residual_sugar::DOUBLE) AS stddev,
       min(residual_sugar::DOUBLE) AS min_value, max(residual_sugar::DOUBLE) AS max_value, max(abs(residual_sugar::DOUBLE)) AS max_abs
FROM t
UNION ALL
SELECT 'citric_acid' AS feature, 8 AS position, count(*)::BIGINT AS n,
       avg(citric_acid::DOUBLE) AS mean, stddev_samp(citric_acid::DOUBLE) AS stddev,
       min(citric_acid::DOUBLE) AS min_value, max(citric_acid::DOUBLE) AS max_value, max(abs(citric_acid::DOUBLE)) AS max_abs
FROM t
UNION ALL
SELECT 'volatile_acidity' AS feature, 9 AS position, count(*)::BIGINT AS n,
       avg(volatile_acidity::DOUBLE) AS mean, stddev_samp(volatile_acidity::DOUBLE) AS stddev,
       min(volatile_acidity::DOUBLE) AS min_value, max(volatile_acidity::DOUBLE) AS max_value, max(abs(volatile_acidity::DOUBLE)) AS max_abs
FROM t
UNION ALL
SELECT 'fixed_acidity' AS feature, 10 AS position, count(*)::BIGINT AS n,
       avg(fixed_acidity::DOUBLE) AS mean, stddev_samp(fixed_acidity::DOUBLE) AS stddev,
       min(fixed_acidity::DOUBLE) AS min_value, max(fixed_acidity::DOUBLE) AS max_value, max(abs(fixed_acidity::DOUBLE)) AS max_abs
FROM t
