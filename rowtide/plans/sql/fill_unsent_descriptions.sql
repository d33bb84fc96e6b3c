WITH described AS (
    SELECT _id, arg_max_null(image.description, seq) FILTER (NOT unsent) AS last_sent,
           arg_max(unsent, seq) AS carried_over
    FROM (SELECT *, seq > 0 AND image.description IS NOT DISTINCT FROM '__unavailable_value' AS unsent FROM product_log)
    WHERE image IS NOT NULL GROUP BY _id
)
SELECT current_products.* REPLACE (last_sent AS description), carried_over
FROM current_products JOIN described USING (_id)
