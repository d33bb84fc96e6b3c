WITH applied AS (
    SELECT seq, {cdc_changed: cdc_changed, cdc_time: cdc_time} AS stamp,
           json_extract(envelope, CASE op WHEN 'd' THEN '$.before' ELSE '$.after' END) AS sent,
           CASE WHEN json_type(sent, '$.product_id') LIKE '%BIGINT'
                THEN TRY_CAST(sent ->> '$.product_id' AS BIGINT) END AS product_id,
           CASE WHEN op <> 'd' THEN {
               product_id: product_id,
               name: sent ->> '$.name',
               description: sent ->> '$.description',
               price: CASE WHEN json_type(sent, '$.price') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                                AND isfinite(TRY_CAST(sent ->> '$.price' AS FLOAT))
                           THEN TRY_CAST(sent ->> '$.price' AS FLOAT) END,
               stock_quantity: CASE WHEN json_type(sent, '$.stock_quantity') LIKE '%BIGINT'
                                    THEN TRY_CAST(sent ->> '$.stock_quantity' AS INTEGER) END
           } END AS image
    FROM messages WHERE collection = 'products' AND op IN ('c', 'u', 'd')
)
SELECT product_id AS _id, unnest(arg_max(image, seq)), unnest(arg_max(stamp, seq))
FROM applied WHERE product_id IS NOT NULL GROUP BY product_id HAVING count(image) > 0
