SELECT product_id, count(*) AS line_count, coalesce(sum(quantity), 0)::BIGINT AS units,
       round(coalesce(sum(amount), 0), 2)::DECIMAL(38, 2) AS revenue
FROM live_lines GROUP BY product_id
