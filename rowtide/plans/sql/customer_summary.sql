SELECT phone,
       first(customer_name ORDER BY order_date DESC NULLS LAST, order_id DESC) AS customer_name,
       first(address ORDER BY order_date DESC NULLS LAST, order_id DESC) AS address,
       count(*) AS order_count, min(order_date) AS first_order, max(order_date) AS last_order,
       round(coalesce(sum(amount), 0), 2)::DECIMAL(38, 2) AS spent
FROM live_orders LEFT JOIN order_sums USING (order_id)
WHERE phone NOT IN ('', '9999999999') GROUP BY phone
