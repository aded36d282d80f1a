WITH firsts AS (
  SELECT * FROM score_requests
  QUALIFY ROW_NUMBER() OVER (PARTITION BY request_id ORDER BY arrived_at ASC) = 1
)
SELECT model_id, date_trunc('hour', submitted_at) AS window_start, count(*)::BIGINT AS requests,
       count(*) FILTER (WHERE NOT coalesce(measurements IS NOT NULL AND NOT isnan(measurements.alcohol) AND NOT isnan(measurements.sulphates) AND NOT isnan(measurements.ph) AND NOT isnan(measurements.density) AND NOT isnan(measurements.free_sulfur_dioxide) AND NOT isnan(measurements.total_sulfur_dioxide) AND NOT isnan(measurements.chlorides) AND NOT isnan(measurements.residual_sugar) AND NOT isnan(measurements.citric_acid) AND NOT isnan(measurements.volatile_acidity) AND NOT isnan(measurements.fixed_acidity), false))::BIGINT AS incomplete
FROM firsts GROUP BY ALL
