SELECT _id AS order_id, log_ts AS last_change_at, (epoch_us(clock) - epoch_us(log_ts)) // 3600000000 AS idle_hours
FROM (
    SELECT *, (SELECT max(log_ts) FROM orders_topic) AS clock FROM order_messages WHERE op <> 'r'
    QUALIFY seq = max(seq) OVER (PARTITION BY _id)
)
WHERE image.status = 'pending' AND log_ts < clock - INTERVAL 72 HOUR
