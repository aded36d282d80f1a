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
),
tl AS (SELECT 'alcohol' AS feature, alcohol::DOUBLE AS value FROM t UNION ALL SELECT 'sulphates' AS feature, sulphates::DOUBLE AS value FROM t UNION ALL SELECT 'ph' AS feature, ph::DOUBLE AS value FROM t UNION ALL SELECT 'density' AS feature, density::DOUBLE AS value FROM t UNION ALL SELECT 'free_sulfur_dioxide' AS feature, free_sulfur_dioxide::DOUBLE AS value FROM t UNION ALL SELECT 'total_sulfur_dioxide' AS feature, total_sulfur_dioxide::DOUBLE AS value FROM t UNION ALL SELECT 'chlorides' AS feature, chlorides::DOUBLE AS value FROM t UNION ALL SELECT 'residual_sugar' AS feature, residual_sugar::DOUBLE AS value FROM t UNION ALL SELECT 'citric_acid' AS feature, citric_acid::DOUBLE AS value FROM t UNION ALL SELECT 'volatile_acidity' AS feature, volatile_acidity::DOUBLE AS value FROM t UNION ALL SELECT 'fixed_acidity' AS feature, fixed_acidity::DOUBLE AS value FROM t),
ranked AS (
  SELECT feature, value, ROW_NUMBER() OVER (PARTITION BY feature ORDER BY value) AS pos,
         count(*) OVER (PARTITION BY feature) AS n
  FROM tl
),
edges AS (
  SELECT feature, list_sort(list(value)) AS edges FROM ranked
  WHERE pos IN (SELECT (i * n + 9) // 10 FROM range(1, 10) AS g(i))
  GROUP BY feature
),
pb AS (
  SELECT tl.feature, len(list_filter(edges.edges, lambda e: e < tl.value)) AS bin, count(*) AS n
  FROM tl JOIN edges ON tl.feature = edges.feature GROUP BY ALL
),
p AS (SELECT feature, bin, n / sum(n) OVER (PARTITION BY feature)::DOUBLE AS p FROM pb),
firsts AS (
  SELECT * FROM score_requests
  QUALIFY ROW_NUMBER() OVER (PARTITION BY request_id ORDER BY arrived_at ASC) = 1
),
rm AS (SELECT strftime(submitted_at AT TIME ZONE 'UTC', '%Y-%m') AS month, measurements FROM firsts),
rl AS (SELECT * FROM (SELECT month, 'alcohol' AS feature, measurements.alcohol AS value FROM rm UNION ALL SELECT month, 'sulphates' AS feature, measurements.sulphates AS value FROM rm UNION ALL SELECT month, 'ph' AS feature, measurements.ph AS value FROM rm UNION ALL SELECT month, 'density' AS feature, measurements.density AS value FROM rm UNION ALL SELECT month, 'free_sulfur_dioxide' AS feature, measurements.free_sulfur_dioxide AS value FROM rm UNION ALL SELECT month, 'total_sulfur_dioxide' AS feature, measurements.total_sulfur_dioxide AS value FROM rm UNION ALL SELECT month, 'chlorides' AS feature, measurements.chlorides AS value FROM rm UNION ALL SELECT month, 'residual_sugar' AS feature, measurements.residual_sugar AS value FROM rm UNION ALL SELECT month, 'citric_acid' AS feature, measurements.citric_acid AS value FROM rm UNION ALL SELECT month, 'volatile_acidity' AS feature, measurements.volatile_acidity AS value FROM rm UNION ALL SELECT month, 'fixed_acidity' AS feature, measurements.fixed_acidity AS value FROM rm) WHERE isfinite(value)),
qb AS (
  SELECT rl.month, rl.feature, len(list_filter(edges.edges, lambda e: e < rl.value)) AS bin, count(*) AS n
  FROM rl JOIN edges ON rl.feature = edges.feature GROUP BY ALL
),
qt AS (SELECT month, feature, sum(n) AS requests FROM qb GROUP BY ALL),
grid AS (SELECT month, feature, requests, b.bin FROM qt CROSS JOIN range(0, 10) AS b(bin)),
full_grid AS (
  SELECT g.month, g.feature, g.requests,
         greatest(coalesce(qb.n / g.requests::DOUBLE, 0.0), 0.0001) AS q,
         greatest(coalesce(p.p, 0.0), 0.0001) AS p
  FROM grid AS g
  LEFT JOIN qb ON g.month = qb.month AND g.feature = qb.feature AND g.bin = qb.bin
  LEFT JOIN p ON g.feature = p.feature AND g.bin = p.bin
)
SELECT month, feature, any_value(requests)::BIGINT AS requests, sum((q - p) * ln(q / p)) AS psi
FROM full_grid GROUP BY month, feature
