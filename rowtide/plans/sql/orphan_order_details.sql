SELECT order_detail_id, l.order_id, l.product_id,
       CASE WHEN l.order_id IS NULL THEN 'no_key' WHEN o._id IS NULL THEN 'missing'
            WHEN o.cdc_changed = 'deleted' THEN 'deleted' ELSE 'live' END AS order_state,
       CASE WHEN l.product_id IS NULL THEN 'no_key' WHEN p._id IS NULL THEN 'missing'
            WHEN p.cdc_changed = 'deleted' THEN 'deleted' ELSE 'live' END AS product_state
FROM live_lines l
LEFT JOIN current_orders o ON o._id = l.order_id
LEFT JOIN current_products p ON p._id = l.product_id
WHERE order_state <> 'live' OR product_state <> 'live'
