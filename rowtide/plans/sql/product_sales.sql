SELECT product_id, name, count(DISTINCT order_id) AS order_count, coalesce(sum(quantity), 0)::BIGINT AS units,
       round(coalesce(sum(amount), 0), 2)::DECIMAL(38, 2) AS revenue
FROM live_products LEFT JOIN (FROM live_lines SEMI JOIN live_orders USING (order_id)) USING (product_id)
GROUP BY ALL
