WITH marked AS (
  SELECT *, (coefficients IS NULL OR len(coefficients) <> 11
             OR list_bool_or(list_transform(coefficients, lambda v: v IS NULL OR NOT isfinite(v)))
             OR NOT isfinite(intercept)) AS bad
  FROM model_weights
),
per AS (
  SELECT model_id, version, class_label, count(*) AS n,
         count(DISTINCT (intercept, coefficients, published_at)) AS variants,
         sum(CASE WHEN bad THEN 1 ELSE 0 END) AS bad
  FROM marked GROUP BY ALL
)
SELECT model_id, version, sum(n)::BIGINT AS rows, count(*)::BIGINT AS classes,
       (sum(n) - sum(variants))::BIGINT AS copies,
       count(*) FILTER (WHERE variants >= 2)::BIGINT AS conflicts,
       sum(bad)::BIGINT AS bad_vectors,
       (min(class_label) = 0 AND count(*) = max(class_label) + 1
        AND count(*) FILTER (WHERE variants >= 2) = 0 AND sum(bad) = 0) AS valid
FROM per GROUP BY model_id, version
