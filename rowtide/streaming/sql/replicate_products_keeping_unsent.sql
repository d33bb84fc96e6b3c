SELECT p.* REPLACE (sent.description AS description)
FROM current_products p LEFT JOIN (
    SELECT _id, arg_max_null(image.description, seq) AS description
    FROM product_log
    WHERE image IS NOT NULL AND (seq = 0 OR image.description IS DISTINCT FROM '__unavailable_value')
    GROUP BY _id
) sent USING (_id)
