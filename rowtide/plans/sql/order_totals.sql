SELECT order_id, line_count, units, gross, gross - total AS discount_total, total
FROM (
    SELECT order_id, coalesce(line_count, 0) AS line_count, coalesce(units, 0)::BIGINT AS units,
           round(coalesce(gross, 0), 2)::DECIMAL(38, 2) AS gross, round(coalesce(amount, 0), 2)::DECIMAL(38, 2) AS total
    FROM live_orders LEFT JOIN order_sums USING (order_id)
)
