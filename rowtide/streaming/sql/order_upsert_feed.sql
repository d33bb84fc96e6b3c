SELECT log_partition, log_offset, unnest(image), cdc_changed, cdc_time
FROM order_messages WHERE message_class = 'upsert'
