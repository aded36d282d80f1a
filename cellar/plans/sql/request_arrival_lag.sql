WITH d AS (
  SELECT request_id, arg_min(model_id, arrived_at) AS model_id, arg_min(submitted_at, arrived_at) AS submitted_at,
         min(arrived_at) AS arrived_at, count(*) AS deliveries
  FROM score_requests GROUP BY request_id
),
l AS (
  SELECT model_id, (submitted_at AT TIME ZONE 'UTC')::DATE AS day,
         (epoch_us(arrived_at) - epoch_us(submitted_at)) / 1e6 AS lag, deliveries
  FROM d
),
ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY model_id, day ORDER BY lag) AS pos,
         count(*) OVER (PARTITION BY model_id, day) AS n
  FROM l
)
SELECT model_id, day, count(*)::BIGINT AS requests,
       max(CASE WHEN pos = (n * 500 + 999) // 1000 THEN lag END) AS median_lag,
       max(CASE WHEN pos = (n * 990 + 999) // 1000 THEN lag END) AS p99_lag,
       max(lag) AS max_lag,
       count(*) FILTER (WHERE lag > 3600)::BIGINT AS late_requests,
       count(*) FILTER (WHERE deliveries > 1)::BIGINT AS redelivered
FROM ranked GROUP BY model_id, day
