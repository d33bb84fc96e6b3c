SELECT order_month, (row_number() OVER (PARTITION BY order_month ORDER BY revenue DESC, product_id))::INTEGER AS place,
       product_id, name, units, revenue
FROM (
    SELECT date_trunc('month', order_date)::DATE AS order_month, product_id, name,
           coalesce(sum(quantity), 0)::BIGINT AS units, round(coalesce(sum(amount), 0), 2)::DECIMAL(38, 2) AS revenue
    FROM live_lines JOIN live_orders USING (order_id) JOIN live_products USING (product_id)
    WHERE order_date IS NOT NULL GROUP BY ALL
)
QUALIFY place <= 10
