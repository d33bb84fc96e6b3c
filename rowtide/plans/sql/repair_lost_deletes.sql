WITH last_changes AS (
    SELECT collection, _id, max(seq) AS changed, arg_max(stamp, seq).cdc_changed AS label
    FROM (
        SELECT 'orders' AS collection, _id, seq, stamp FROM order_log
        UNION ALL SELECT 'products', _id, seq, stamp FROM product_log
        UNION ALL SELECT 'order_details', _id, seq, stamp FROM line_log
    )
    GROUP BY collection, _id
),
last_tombstones AS (
    SELECT collection, named_key AS _id, seq, log_partition, log_offset, log_ts
    FROM messages WHERE message_class = 'tombstone'
    QUALIFY seq = max(seq) OVER (PARTITION BY collection, named_key)
)
SELECT collection, _id, log_partition, log_offset, log_ts AS deleted_at
FROM last_changes JOIN last_tombstones USING (collection, _id)
WHERE seq > changed AND label IS DISTINCT FROM 'deleted'
