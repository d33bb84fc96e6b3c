SELECT order_id, page, pages, items[page * 20 - 19 : page * 20] AS items
FROM (
    SELECT order_id, items, (len(items) + 19) // 20 AS pages, unnest(generate_series(1, pages)) AS page
    FROM order_items SEMI JOIN live_orders USING (order_id)
)
