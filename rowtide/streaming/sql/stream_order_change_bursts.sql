WITH marked AS (
    SELECT *, log_ts > lag(log_ts) OVER (PARTITION BY _id ORDER BY log_ts) + INTERVAL 30 MINUTE AS starts
    FROM order_messages WHERE op <> 'r'
)
SELECT _id AS order_id, min(log_ts) AS burst_start, max(log_ts) AS burst_end, count(*) AS changes,
       arg_max(cdc_changed, seq) AS cdc_changed, arg_max_null(image.status, seq) AS status
FROM (SELECT *, count(*) FILTER (starts) OVER (PARTITION BY _id ORDER BY log_ts) AS burst FROM marked)
GROUP BY _id, burst
