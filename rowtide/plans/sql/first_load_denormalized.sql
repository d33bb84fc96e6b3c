SELECT o.*, date_trunc('month', order_date)::DATE AS order_month,
       order_detail_id, l.product_id, unit_price, quantity::INTEGER AS quantity, discount,
       name AS product_name, price AS list_price,
       (TRY_CAST(unit_price::DOUBLE::VARCHAR AS DECIMAL(10, 2))::DECIMAL(24, 2) * quantity
        * (1 - TRY_CAST(discount::DOUBLE::VARCHAR AS DECIMAL(10, 2))))::DECIMAL(38, 4) AS amount
FROM orders_snapshot o
LEFT JOIN order_details_snapshot l ON l.order_id = o.order_id
LEFT JOIN products_snapshot p ON p.product_id = l.product_id
