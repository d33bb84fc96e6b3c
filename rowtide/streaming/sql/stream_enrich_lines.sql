SELECT log_partition, log_offset, unnest(image),
       name AS product_name, price AS list_price, amount, cdc_changed, cdc_time
FROM line_log LEFT JOIN products_snapshot p ON p.product_id = image.product_id
WHERE message_class = 'upsert'
