WITH replayed AS (
    SELECT collection, _id, arg_max_null(fields, seq) AS topic_row
    FROM (
        SELECT collection, _id, seq, to_json(image) AS fields FROM order_messages WHERE commit_time < '2025-03-15 09:00'
        UNION ALL
        SELECT collection, _id, seq, to_json(image) FROM product_messages WHERE commit_time < '2025-03-15 12:00'
        UNION ALL
        SELECT collection, _id, seq, to_json(image) FROM line_messages WHERE commit_time < '2025-03-15 15:00'
    )
    GROUP BY ALL HAVING topic_row IS NOT NULL
),
snapshots AS (
    SELECT 'orders' AS collection, order_id AS _id, to_json(s) AS source_row FROM orders_snapshot s
    UNION ALL SELECT 'products', product_id, to_json(s) FROM products_snapshot s
    UNION ALL SELECT 'order_details', order_detail_id, to_json(s) FROM order_details_snapshot s
)
SELECT collection, _id,
       CASE WHEN topic_row IS NULL THEN 'only_in_snapshot' WHEN source_row IS NULL THEN 'only_in_topic'
            ELSE 'different' END AS problem,
       CASE WHEN problem = 'different' THEN array_to_string(list_filter(
           json_keys(source_row),
           lambda field: json_extract_string(source_row, field) IS DISTINCT FROM json_extract_string(topic_row, field)
       ), ',') END AS fields
FROM replayed FULL JOIN snapshots USING (collection, _id)
WHERE topic_row::VARCHAR IS DISTINCT FROM source_row::VARCHAR
