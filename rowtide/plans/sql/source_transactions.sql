SELECT tx_id, min(commit_time) AS commit_time, min(lsn) AS first_lsn, max(lsn) AS last_lsn,
       count(*) FILTER (collection = 'orders') AS order_changes,
       count(*) FILTER (collection = 'products') AS product_changes,
       count(*) FILTER (collection = 'order_details') AS line_changes,
       (epoch_us(max(log_ts)) - epoch_us(min(log_ts))) // 1000 AS spread_ms
FROM (
    SELECT * FROM changes WHERE tx_id IS NOT NULL AND lsn IS NOT NULL
    QUALIFY seq = min(seq) OVER (PARTITION BY collection, _id, op, tx_id, lsn)
)
GROUP BY tx_id
