SELECT _id AS product_id, log_ts::DATE AS log_date,
       coalesce(sum(movement) FILTER (movement > 0), 0)::BIGINT AS units_in,
       coalesce(-sum(movement) FILTER (movement < 0), 0)::BIGINT AS units_out,
       arg_max(stock, seq) AS closing_stock, min(stock) AS lowest_stock
FROM (
    SELECT *, image.stock_quantity AS stock, stock::BIGINT - lag(stock) OVER (PARTITION BY _id ORDER BY seq) AS movement
    FROM product_messages WHERE image.stock_quantity IS NOT NULL
)
GROUP BY ALL
