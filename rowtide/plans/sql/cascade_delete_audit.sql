SELECT o.order_id, o.cdc_time AS deleted_at,
       count(l._id) FILTER (l.cdc_changed = 'deleted') AS deleted_lines,
       count(l._id) - deleted_lines AS live_lines,
       live_lines = 0 AS complete,
       epoch_ms(max(l.cdc_time) FILTER (l.cdc_changed = 'deleted')) - epoch_ms(o.cdc_time) AS cascade_lag_ms
FROM current_orders o LEFT JOIN current_lines l ON l.order_id = o.order_id
WHERE o.cdc_changed = 'deleted' GROUP BY o.order_id, o.cdc_time
