SELECT *, NULL::VARCHAR AS cdc_changed, NULL::TIMESTAMP AS cdc_time
FROM (
    SELECT 'orders' AS collection, order_id AS _id, * FROM orders_snapshot
    UNION ALL BY NAME
    SELECT 'products' AS collection, product_id AS _id, * FROM products_snapshot
    UNION ALL BY NAME
    SELECT 'order_details' AS collection, order_detail_id AS _id, * REPLACE (quantity::INTEGER AS quantity)
    FROM order_details_snapshot
)
