SELECT strftime(measured_at AT TIME ZONE 'UTC', '%Y-%m') AS month,
       count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE (epoch_us(ingested_at) - epoch_us(measured_at)) / 1e6 > 604800)::BIGINT AS late_rows,
       max((epoch_us(ingested_at) - epoch_us(measured_at)) / 1e6) / 86400.0 AS max_delay_days,
       avg((epoch_us(ingested_at) - epoch_us(measured_at)) / 1e6) / 3600.0 AS mean_delay_hours
FROM wine_samples GROUP BY 1
