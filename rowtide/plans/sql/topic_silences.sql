SELECT collection, log_ts AS silent_since, resumed_at, (epoch_us(until) - epoch_us(log_ts)) // 1000000 AS seconds
FROM (
    SELECT *, lead(log_ts) OVER (PARTITION BY collection ORDER BY log_ts) AS resumed_at,
           coalesce(resumed_at, max(log_ts) OVER ()) AS until
    FROM deliveries
)
WHERE until > log_ts + INTERVAL 30 MINUTE
