SELECT collection, commit_hour, len(lags) AS changes, slow_changes,
       lags[ceil(0.5 * len(lags))::BIGINT] AS p50_ms, lags[ceil(0.95 * len(lags))::BIGINT] AS p95_ms, lags[-1] AS max_ms
FROM (
    SELECT collection, date_trunc('hour', commit_time) AS commit_hour,
           list(lag_ms ORDER BY lag_ms) AS lags, count(*) FILTER (lag_ms > 10000) AS slow_changes
    FROM (SELECT *, epoch_us(log_ts) // 1000 - epoch_ms(commit_time) AS lag_ms FROM changes)
    WHERE commit_time IS NOT NULL
    GROUP BY ALL
)
