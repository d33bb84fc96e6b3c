SELECT order_id, customer_name, address, phone, order_date, status,
       coalesce(items, []) AS items, round(coalesce(amount, 0), 2)::DECIMAL(38, 2) AS total
FROM live_orders LEFT JOIN order_items USING (order_id) LEFT JOIN order_sums USING (order_id)
