SELECT collection, _id, cdc_time AS deleted_at, coalesce(cdc_time < '2025-05-01', false) AS purged
FROM (
    SELECT 'orders' AS collection, * FROM current_orders
    UNION ALL BY NAME SELECT 'products' AS collection, * FROM current_products
    UNION ALL BY NAME SELECT 'order_details' AS collection, * FROM current_lines
)
WHERE cdc_changed = 'deleted'
