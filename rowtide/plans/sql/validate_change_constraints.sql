WITH rules(field_name, required, max_length) AS (
    VALUES ('customer_name', true, 100), ('address', true, 100), ('phone', true, 10), ('status', false, 50),
           ('name', true, 100), ('price', true, NULL), ('stock_quantity', true, NULL),
           ('order_id', true, NULL), ('product_id', true, NULL),
           ('unit_price', true, NULL), ('quantity', true, NULL), ('discount', true, NULL)
)
SELECT collection, log_partition, log_offset, field_name, _id,
       CASE WHEN required AND json_extract_string(envelope, '$.after.' || field_name) IS NULL THEN 'null_value'
            WHEN length(json_extract_string(envelope, '$.after.' || field_name)) > max_length THEN 'too_long'
       END AS violation
FROM changes JOIN declared_fields USING (collection) JOIN rules USING (field_name)
WHERE op <> 'd' AND violation IS NOT NULL
