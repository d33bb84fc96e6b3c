WITH readings AS (
    SELECT *, count(*) FILTER (image.stock_quantity > 0) OVER by_key AS times_in_stock,
           lead(log_ts) OVER by_key AS next_ts
    FROM product_messages WHERE message_class = 'upsert' AND image.stock_quantity IS NOT NULL
    WINDOW by_key AS (PARTITION BY _id ORDER BY seq)
)
SELECT _id AS product_id, arg_min(log_partition, seq) AS log_partition, arg_min(log_offset, seq) AS log_offset,
       arg_min(log_ts, seq) AS opened_at, arg_max_null(next_ts, seq) AS closed_at,
       min(image.stock_quantity) AS lowest_stock
FROM readings WHERE image.stock_quantity <= 0 GROUP BY _id, times_in_stock
