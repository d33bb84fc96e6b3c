SELECT collection, log_partition, log_offset, message_class,
       CASE WHEN message_class IN ('read', 'upsert', 'delete') THEN _id END AS _id
FROM messages
