WITH firsts AS (
  SELECT * FROM score_requests
  QUALIFY ROW_NUMBER() OVER (PARTITION BY request_id ORDER BY arrived_at ASC) = 1
),
w0 AS (
  SELECT * FROM model_weights
  QUALIFY ROW_NUMBER() OVER (PARTITION BY model_id, version, class_label
                             ORDER BY published_at DESC, intercept DESC, coefficients DESC) = 1
),
versions AS (
  SELECT model_id, version, min(published_at) AS published_at FROM w0 GROUP BY model_id, version
),
spans AS (
  SELECT *, lead(published_at) OVER (PARTITION BY model_id ORDER BY published_at, version) AS valid_until
  FROM versions
),
f AS (
  SELECT r.request_id, r.model_id, r.submitted_at, v.version, [measurements.alcohol, measurements.sulphates, measurements.ph, measurements.density, measurements.free_sulfur_dioxide, measurements.total_sulfur_dioxide, measurements.chlorides, measurements.residual_sugar, measurements.citric_acid, measurements.volatile_acidity, measurements.fixed_acidity] AS x,
         coalesce(measurements IS NOT NULL AND isfinite(measurements.alcohol) AND isfinite(measurements.sulphates) AND isfinite(measurements.ph) AND isfinite(measurements.density) AND isfinite(measurements.free_sulfur_dioxide) AND isfinite(measurements.total_sulfur_dioxide) AND isfinite(measurements.chlorides) AND isfinite(measurements.residual_sugar) AND isfinite(measurements.citric_acid) AND isfinite(measurements.volatile_acidity) AND isfinite(measurements.fixed_acidity), false) AS ok
  FROM firsts AS r
  LEFT JOIN spans AS v
    ON r.model_id = v.model_id AND v.published_at <= r.submitted_at
   AND (v.valid_until IS NULL OR r.submitted_at < v.valid_until)
),
z AS (
  SELECT f.request_id, w.class_label, w.intercept + w.coefficients[1] * f.x[1] + w.coefficients[2] * f.x[2] + w.coefficients[3] * f.x[3] + w.coefficients[4] * f.x[4] + w.coefficients[5] * f.x[5] + w.coefficients[6] * f.x[6] + w.coefficients[7] * f.x[7] + w.coefficients[8] * f.x[8] + w.coefficients[9] * f.x[9] + w.coefficients[10] * f.x[10] + w.coefficients[11] * f.x[11] AS z
  FROM f JOIN w0 AS w ON f.model_id = w.model_id AND f.version = w.version
  WHERE f.ok
),
r AS (SELECT request_id, list(z ORDER BY class_label) AS raw FROM z GROUP BY request_id),
req_scored AS (
  SELECT f.request_id, f.model_id, f.version, f.submitted_at,
         CASE WHEN f.version IS NULL THEN 'no_model' WHEN NOT f.ok THEN 'incomplete' ELSE 'scored' END AS status,
         CASE WHEN f.version IS NOT NULL AND f.ok
              THEN (list_position(r.raw, list_max(r.raw)) - 1)::DOUBLE END AS prediction,
         CASE WHEN f.version IS NOT NULL AND f.ok
              THEN list_transform(r.raw, lambda v: exp(v - list_max(r.raw))
                   / list_sum(list_transform(r.raw, lambda u: exp(u - list_max(r.raw))))) END AS probability
  FROM f LEFT JOIN r ON f.request_id = r.request_id
)
SELECT request_id, model_id, version, submitted_at, status, prediction, probability FROM req_scored
