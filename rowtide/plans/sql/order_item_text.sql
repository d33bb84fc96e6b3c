SELECT order_id, coalesce(string_agg(piece, ', ' ORDER BY order_detail_id), '') AS item_text
FROM live_orders LEFT JOIN (
    SELECT order_id, order_detail_id, coalesce(name, 'unknown') || coalesce(' x ' || quantity, '') AS piece
    FROM live_lines LEFT JOIN current_products USING (product_id)
) USING (order_id)
GROUP BY order_id
