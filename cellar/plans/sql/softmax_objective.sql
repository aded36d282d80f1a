WITH t0 AS (
  SELECT quality AS label, [alcohol::DOUBLE, sulphates::DOUBLE, ph::DOUBLE, density::DOUBLE, free_sulfur_dioxide::DOUBLE, total_sulfur_dioxide::DOUBLE, chlorides::DOUBLE, residual_sugar::DOUBLE, citric_acid::DOUBLE, volatile_acidity::DOUBLE, fixed_acidity::DOUBLE] AS x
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
  AND isfinite(fixed_acidity) AND quality < 10
),
sig AS (SELECT [stddev_samp(x[1]), stddev_samp(x[2]), stddev_samp(x[3]), stddev_samp(x[4]), stddev_samp(x[5]), stddev_samp(x[6]), stddev_samp(x[7]), stddev_samp(x[8]), stddev_samp(x[9]), stddev_samp(x[10]), stddev_samp(x[11])] AS sigma FROM t0),
w0 AS (
  SELECT * FROM model_weights
  QUALIFY ROW_NUMBER() OVER (PARTITION BY model_id, version, class_label
                             ORDER BY published_at DESC, intercept DESC, coefficients DESC) = 1
),
w AS (SELECT * FROM w0 WHERE version = (SELECT max(version) FROM w0 AS v WHERE v.model_id = w0.model_id)),
z AS (
  SELECT w.model_id, w.version, s.rid, s.label, w.class_label,
         w.intercept + w.coefficients[1] * s.x[1] + w.coefficients[2] * s.x[2] + w.coefficients[3] * s.x[3] + w.coefficients[4] * s.x[4] + w.coefficients[5] * s.x[5] + w.coefficients[6] * s.x[6] + w.coefficients[7] * s.x[7] + w.coefficients[8] * s.x[8] + w.coefficients[9] * s.x[9] + w.coefficients[10] * s.x[10] + w.coefficients[11] * s.x[11] AS z
  FROM (SELECT row_number() OVER () AS rid, * FROM t0) AS s CROSS JOIN w
),
r AS (SELECT model_id, version, rid, label, list(z ORDER BY class_label) AS raw_prediction FROM z GROUP BY ALL),
loss AS (
  SELECT model_id, version, count(*)::BIGINT AS rows,
         avg((list_max(raw_prediction) + ln(list_sum(list_transform(raw_prediction, lambda u: exp(u - list_max(raw_prediction)))))) - raw_prediction[label + 1]) AS mean_log_loss
  FROM r GROUP BY model_id, version
),
pen AS (
  SELECT w.model_id, 1e-6 / 2.0 * sum(list_sum(list_transform(range(11), lambda j: pow(sig.sigma[j + 1] * w.coefficients[j + 1], 2)))) AS penalty
  FROM w CROSS JOIN sig GROUP BY w.model_id
)
SELECT loss.model_id, loss.version, loss.rows, loss.mean_log_loss, pen.penalty,
       loss.mean_log_loss + pen.penalty AS objective
FROM loss JOIN pen ON loss.model_id = pen.model_id
