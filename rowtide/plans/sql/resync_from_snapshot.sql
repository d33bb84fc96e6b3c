WITH stored AS (
    SELECT collection, _id, fields AS stored_row, unnest(stamp)
    FROM (
        SELECT 'orders' AS collection, _id, seq, stamp, to_json(image) AS fields FROM order_log
        UNION ALL SELECT 'products', _id, seq, stamp, to_json(image) FROM product_log
        UNION ALL SELECT 'order_details', _id, seq, stamp, to_json(image) FROM line_log
    )
    QUALIFY seq = max(seq) OVER (PARTITION BY collection, _id)
),
snapshots AS (
    SELECT 'orders' AS collection, order_id AS _id, to_json(s) AS source_row FROM orders_later_snapshot s
    UNION ALL SELECT 'products', product_id, to_json(s) FROM products_later_snapshot s
    UNION ALL SELECT 'order_details', order_detail_id, to_json(s) FROM order_details_later_snapshot s
)
SELECT collection, _id,
       CASE WHEN source_row IS NULL THEN 'deleted' WHEN stored_row IS NULL THEN 'inserted'
            ELSE 'updated' END AS cdc_changed
FROM stored FULL JOIN snapshots USING (collection, _id)
WHERE (stored.cdc_changed IS NULL OR cdc_time < TIMESTAMP '2025-06-01')
  AND stored_row::VARCHAR IS DISTINCT FROM source_row::VARCHAR
