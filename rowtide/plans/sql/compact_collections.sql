SELECT * EXCLUDE (cdc_changed, cdc_time), cdc_changed, cdc_time
FROM (
    SELECT 'orders' AS collection, * FROM current_orders
    UNION ALL BY NAME SELECT 'products' AS collection, * FROM current_products
    UNION ALL BY NAME SELECT 'order_details' AS collection, * FROM current_lines
)
