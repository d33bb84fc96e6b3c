SELECT batch_start, _id AS product_id, image.name, image.description, image.price, image.stock_quantity,
       image IS NOT NULL AS has_image, stamp.cdc_changed, stamp.cdc_time, changes
FROM (
    SELECT date_trunc('hour', log_ts) AS batch_start, _id,
           arg_max(image, seq) AS image, arg_max(stamp, seq) AS stamp, count(*) AS changes
    FROM product_messages WHERE op <> 'r' GROUP BY ALL
)
