SELECT status, count(*) FILTER (cdc_changed IS DISTINCT FROM 'deleted') AS live_count,
       count(*) FILTER (cdc_changed = 'deleted') AS deleted_count
FROM current_orders GROUP BY status
