WITH w0 AS (
  SELECT * FROM model_weights
  QUALIFY ROW_NUMBER() OVER (PARTITION BY model_id, version, class_label
                             ORDER BY published_at DESC, intercept DESC, coefficients DESC) = 1
)
SELECT model_id, class_label, version, intercept, coefficients, published_at
FROM w0
WHERE version = (SELECT max(version) FROM w0 AS v WHERE v.model_id = w0.model_id)
