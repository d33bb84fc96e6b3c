SELECT log_partition, log_offset, _id AS order_id, lsn, cdc_changed, cdc_time
FROM order_messages WHERE op <> 'r'
QUALIFY lsn IS NULL OR seq = min(seq) OVER (PARTITION BY _id, op, lsn)
