WITH s0 AS (
  SELECT * FROM wine_samples WHERE split = 'test'
  QUALIFY ROW_NUMBER() OVER (PARTITION BY sample_id, split ORDER BY ingested_at DESC, batch_id DESC, winery_id DESC NULLS LAST, wine_type DESC NULLS LAST, vintage DESC NULLS LAST, fixed_acidity DESC NULLS LAST, volatile_acidity DESC NULLS LAST, citric_acid DESC NULLS LAST, residual_sugar DESC NULLS LAST, chlorides DESC NULLS LAST, free_sulfur_dioxide DESC NULLS LAST, total_sulfur_dioxide DESC NULLS LAST, density DESC NULLS LAST, ph DESC NULLS LAST, sulphates DESC NULLS LAST, alcohol DESC NULLS LAST, quality DESC NULLS LAST, measured_at DESC NULLS LAST) = 1
),
s AS (
  SELECT sample_id, quality AS label, [alcohol::DOUBLE, sulphates::DOUBLE, ph::DOUBLE, density::DOUBLE, free_sulfur_dioxide::DOUBLE, total_sulfur_dioxide::DOUBLE, chlorides::DOUBLE, residual_sugar::DOUBLE, citric_acid::DOUBLE, volatile_acidity::DOUBLE, fixed_acidity::DOUBLE] AS x
  FROM s0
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
w0 AS (
  SELECT * FROM model_weights
  QUALIFY ROW_NUMBER() OVER (PARTITION BY model_id, version, class_label
                             ORDER BY published_at DESC, intercept DESC, coefficients DESC) = 1
),
w AS (
  SELECT * FROM w0
),
z AS (
  SELECT s.sample_id, w.model_id, w.version, s.label, w.class_label,
         w.intercept + w.coefficients[1] * s.x[1] + w.coefficients[2] * s.x[2] + w.coefficients[3] * s.x[3] + w.coefficients[4] * s.x[4] + w.coefficients[5] * s.x[5] + w.coefficients[6] * s.x[6] + w.coefficients[7] * s.x[7] + w.coefficients[8] * s.x[8] + w.coefficients[9] * s.x[9] + w.coefficients[10] * s.x[10] + w.coefficients[11] * s.x[11] AS z
  FROM s CROSS JOIN w
),
r AS (
  SELECT sample_id, model_id, version, label, list(z ORDER BY class_label) AS raw_prediction
  FROM z GROUP BY ALL
),
scored AS (
  SELECT *,
         list_transform(raw_prediction, lambda v: exp(v - list_max(raw_prediction))
             / list_sum(list_transform(raw_prediction, lambda u: exp(u - list_max(raw_prediction))))) AS probability,
         (list_position(raw_prediction, list_max(raw_prediction)) - 1)::DOUBLE AS prediction
  FROM r
),
cm AS (
  SELECT model_id, version, label AS label, prediction, count(*) AS n FROM scored GROUP BY ALL
),
a AS (
  SELECT model_id, version, label::DOUBLE AS c, sum(n)::DOUBLE AS support,
         sum(CASE WHEN label::DOUBLE = prediction THEN n ELSE 0 END)::DOUBLE AS tp
  FROM cm GROUP BY ALL
),
p AS (
  SELECT model_id, version, prediction AS c, sum(n)::DOUBLE AS predicted FROM cm GROUP BY ALL
),
metrics AS (
  SELECT a.model_id, a.version, sum(a.support)::BIGINT AS rows,
         sum(a.tp) / sum(a.support) AS accuracy,
         sum(a.support * ((2.0::DOUBLE * a.tp) / (a.support + coalesce(p.predicted, 0)))) / sum(a.support) AS weighted_f1
  FROM a LEFT JOIN p ON a.model_id IS NOT DISTINCT FROM p.model_id AND a.version IS NOT DISTINCT FROM p.version AND a.c = p.c
  GROUP BY a.model_id, a.version
)
SELECT model_id, version, rows, accuracy, weighted_f1 FROM metrics
