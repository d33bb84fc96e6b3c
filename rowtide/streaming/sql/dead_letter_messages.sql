SELECT collection, log_partition, log_offset, log_ts, message_class AS reason, msg_key, msg_value
FROM messages WHERE message_class IN ('corrupt', 'unrecognised', 'keyless')
