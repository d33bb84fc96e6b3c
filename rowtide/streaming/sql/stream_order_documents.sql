SELECT _id, customer_name, status, cdc_changed, coalesce(items, []) AS items
FROM current_orders LEFT JOIN order_items USING (order_id)
