SELECT msg_key, msg_value, topic, log_partition, log_offset, log_ts
FROM product_messages WHERE op <> 'r'
QUALIFY seq IN (max(seq) OVER (PARTITION BY _id), max(seq) FILTER (op <> 'd') OVER (PARTITION BY _id))
