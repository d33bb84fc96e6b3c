SELECT unnest(coalesce(later, earlier)),
       CASE WHEN earlier IS NULL THEN 'added' WHEN later IS NULL THEN 'removed' ELSE 'changed' END AS net_change
FROM (
    SELECT arg_max_null(image, seq) FILTER (seq = 0 OR log_ts < '2025-04-01') AS earlier,
           arg_max_null(image, seq) FILTER (seq = 0 OR log_ts < '2025-05-01') AS later
    FROM order_log GROUP BY _id
)
WHERE earlier IS DISTINCT FROM later
