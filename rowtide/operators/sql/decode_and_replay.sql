-- The WITH clause that the SQL definitions of all jobs share: messages, their classes and the current rows.
-- DuckDB cannot parse an envelope that other text follows, so here, unlike in the jobs, that is corrupt.
WITH deliveries AS (
    SELECT 'orders' AS collection, * FROM orders_topic
    UNION ALL SELECT 'products', * FROM products_topic
    UNION ALL SELECT 'order_details', * FROM order_details_topic
),
declared_fields(collection, field_name, field_type) AS (
    VALUES ('orders', 'order_id', 'bigint'), ('orders', 'customer_name', 'text'), ('orders', 'address', 'text'),
           ('orders', 'phone', 'text'), ('orders', 'order_date', 'bigint'), ('orders', 'status', 'text'),
           ('products', 'product_id', 'bigint'), ('products', 'name', 'text'), ('products', 'description', 'text'),
           ('products', 'price', 'decimal'), ('products', 'stock_quantity', 'int'),
           ('order_details', 'order_detail_id', 'bigint'), ('order_details', 'order_id', 'bigint'),
           ('order_details', 'product_id', 'bigint'), ('order_details', 'unit_price', 'float'),
           ('order_details', 'quantity', 'int'), ('order_details', 'discount', 'float')
),
envelopes AS MATERIALIZED (
    SELECT * EXCLUDE (parsed),
           CASE WHEN json_type(parsed) = 'OBJECT' THEN parsed END AS envelope,
           row_number() OVER (PARTITION BY collection ORDER BY log_offset, log_partition) AS seq
    FROM (SELECT *, TRY_CAST(TRY(decode(msg_value)) AS JSON) AS parsed FROM (SELECT DISTINCT * FROM deliveries))
),
unfit AS (
    SELECT DISTINCT collection, seq, true AS has_unfit_number
    FROM (
        SELECT collection, seq, field_type,
               json_type(envelope, '$.' || side || '.' || field_name) AS sent_type,
               json_extract_string(envelope, '$.' || side || '.' || field_name) AS sent
        FROM envelopes JOIN (SELECT *, unnest(['before', 'after']) AS side FROM declared_fields) USING (collection)
        WHERE field_type <> 'text'
    )
    WHERE sent_type <> 'NULL' AND NOT (sent_type IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND CASE field_type
        WHEN 'bigint' THEN sent_type <> 'DOUBLE' AND TRY_CAST(sent AS BIGINT) IS NOT NULL
        WHEN 'int' THEN sent_type <> 'DOUBLE' AND TRY_CAST(sent AS INTEGER) IS NOT NULL
        WHEN 'decimal' THEN TRY_CAST(sent AS DECIMAL(10, 2)) IS NOT NULL
        ELSE coalesce(isfinite(TRY_CAST(sent AS FLOAT)), false)
    END)
),
envelope_fields AS (
    SELECT *,
           envelope ->> '$.op' AS op,
           TRY_CAST(json_extract_string(
               envelope,
               '$.' || CASE op WHEN 'd' THEN 'before.' ELSE 'after.' END || rtrim(collection, 's') || '_id'
           ) AS BIGINT) AS _id,
           TRY_CAST(TRY(decode(msg_key)) AS JSON) -> ('$.' || rtrim(collection, 's') || '_id') AS key_member,
           CASE WHEN json_type(key_member) IN ('BIGINT', 'UBIGINT')
                THEN TRY_CAST(key_member AS BIGINT) END AS named_key,
           list_transform(
               json_extract_string(envelope, ['$.ts_ms', '$.source.ts_ms', '$.source.lsn', '$.source.txId']),
               lambda sent: CASE WHEN regexp_full_match(sent, '-?[0-9]+') THEN TRY_CAST(sent AS BIGINT) END
           ) AS numbers
    FROM envelopes LEFT JOIN unfit USING (collection, seq)
),
messages AS MATERIALIZED (
    SELECT * EXCLUDE (numbers, has_unfit_number, key_member),
           CASE WHEN msg_value IS NULL THEN 'tombstone'
                WHEN envelope IS NULL OR has_unfit_number
                     OR json_type(envelope, '$.before') NOT IN ('NULL', 'OBJECT')
                     OR json_type(envelope, '$.after') NOT IN ('NULL', 'OBJECT') THEN 'corrupt'
                WHEN op IS NULL OR op NOT IN ('c', 'u', 'd', 'r') THEN 'unrecognised'
                WHEN _id IS NULL THEN 'keyless'
                WHEN op = 'r' THEN 'read'
                WHEN op = 'd' THEN 'delete'
                ELSE 'upsert' END AS message_class,
           CASE op WHEN 'c' THEN 'inserted' WHEN 'u' THEN 'updated' WHEN 'd' THEN 'deleted' END AS cdc_changed,
           IF(numbers[1] BETWEEN -62135596800000 AND 253402300799999, epoch_ms(numbers[1]), NULL) AS cdc_time,
           IF(numbers[2] BETWEEN -62135596800000 AND 253402300799999, epoch_ms(numbers[2]), NULL) AS commit_time,
           numbers[3] AS lsn,
           numbers[4] AS tx_id
    FROM envelope_fields
),
reads_and_changes AS MATERIALIZED (
    SELECT *, {cdc_changed: cdc_changed, cdc_time: CASE WHEN op <> 'r' THEN cdc_time END} AS stamp
    FROM messages WHERE message_class IN ('read', 'upsert', 'delete')
),
changes AS (SELECT * FROM reads_and_changes WHERE op <> 'r'),

-- Each table's reads and changes, with the typed row as `image`; a delete has none.
order_messages AS (
    SELECT *, CASE WHEN op <> 'd' THEN {
        order_id: _id,
        customer_name: envelope ->> '$.after.customer_name',
        address: envelope ->> '$.after.address',
        phone: envelope ->> '$.after.phone',
        order_date: CASE WHEN micros BETWEEN -62135596800000000 AND 253402300799999999 THEN make_timestamp(micros) END,
        status: envelope ->> '$.after.status'
    } END AS image
    FROM (SELECT *, TRY_CAST(envelope ->> '$.after.order_date' AS BIGINT) AS micros FROM reads_and_changes)
    WHERE collection = 'orders'
),
product_messages AS (
    SELECT *, CASE WHEN op <> 'd' THEN {
        product_id: _id,
        name: envelope ->> '$.after.name',
        description: envelope ->> '$.after.description',
        price: TRY_CAST(envelope ->> '$.after.price' AS DECIMAL(10, 2)),
        stock_quantity: TRY_CAST(envelope ->> '$.after.stock_quantity' AS INTEGER)
    } END AS image
    FROM reads_and_changes WHERE collection = 'products'
),
line_messages AS (
    SELECT *, CASE WHEN op <> 'd' THEN {
        order_detail_id: _id,
        order_id: TRY_CAST(envelope ->> '$.after.order_id' AS BIGINT),
        product_id: TRY_CAST(envelope ->> '$.after.product_id' AS BIGINT),
        unit_price: TRY_CAST(envelope ->> '$.after.unit_price' AS FLOAT),
        quantity: TRY_CAST(envelope ->> '$.after.quantity' AS INTEGER),
        discount: TRY_CAST(envelope ->> '$.after.discount' AS FLOAT)
    } END AS image
    FROM reads_and_changes WHERE collection = 'order_details'
),

-- Each table's changes, preceded by its snapshot rows.
order_log AS (
    SELECT * FROM order_messages WHERE op <> 'r'
    UNION ALL BY NAME
    SELECT order_id AS _id, 0 AS seq, s AS image, {cdc_changed: NULL, cdc_time: NULL} AS stamp
    FROM orders_snapshot s
),
product_log AS (
    SELECT * FROM product_messages WHERE op <> 'r'
    UNION ALL BY NAME
    SELECT product_id AS _id, 0 AS seq, s AS image, {cdc_changed: NULL, cdc_time: NULL} AS stamp
    FROM products_snapshot s
),
line_log AS (
    SELECT *,
           TRY_CAST(image.unit_price::DOUBLE::VARCHAR AS DECIMAL(10, 2)) AS charged,
           charged::DECIMAL(24, 2) * image.quantity AS gross,
           (gross * (1 - TRY_CAST(image.discount::DOUBLE::VARCHAR AS DECIMAL(10, 2))))::DECIMAL(38, 4) AS amount
    FROM (
        SELECT * FROM line_messages WHERE op <> 'r'
        UNION ALL BY NAME
        SELECT order_detail_id AS _id, 0 AS seq, s AS image, {cdc_changed: NULL, cdc_time: NULL} AS stamp
        FROM order_details_snapshot s
    )
),

-- arg_max passes over null images, so a deleted row keeps the fields of its last upsert.
current_orders AS (
    SELECT _id, unnest(arg_max(image, seq)), unnest(arg_max(stamp, seq))
    FROM order_log GROUP BY _id HAVING count(image) > 0
),
current_products AS (
    SELECT _id, unnest(arg_max(image, seq)), unnest(arg_max(stamp, seq))
    FROM product_log GROUP BY _id HAVING count(image) > 0
),
current_lines AS (
    SELECT _id, unnest(arg_max(image, seq)), unnest(arg_max(stamp, seq))
    FROM line_log GROUP BY _id HAVING count(image) > 0
),
live_orders AS (SELECT * FROM current_orders WHERE cdc_changed IS DISTINCT FROM 'deleted'),
live_products AS (SELECT * FROM current_products WHERE cdc_changed IS DISTINCT FROM 'deleted'),
live_lines AS (
    SELECT unnest(image), gross, amount
    FROM (SELECT * FROM line_log QUALIFY seq = max(seq) OVER (PARTITION BY _id))
    WHERE image IS NOT NULL
),
order_sums AS (
    SELECT order_id, count(*) AS line_count, sum(quantity) AS units, sum(amount) AS amount,
           sum(gross) FILTER (amount IS NOT NULL) AS gross
    FROM live_lines GROUP BY order_id
),
order_items AS (
    SELECT order_id, list({
        order_detail_id: order_detail_id, product_id: product_id, product_name: name,
        unit_price: unit_price, quantity: quantity, discount: discount
    } ORDER BY order_detail_id) AS items
    FROM live_lines LEFT JOIN current_products USING (product_id) GROUP BY order_id
)
