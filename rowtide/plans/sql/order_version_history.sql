WITH filled AS (
    SELECT *, last_value(image IGNORE NULLS) OVER (PARTITION BY _id ORDER BY seq) AS fields FROM order_messages
)
SELECT _id AS order_id, (row_number() OVER by_key)::INTEGER AS version,
       fields.customer_name, fields.address, fields.phone, fields.order_date, fields.status, cdc_changed,
       cdc_time AS valid_from, lead(cdc_time) OVER by_key AS valid_to, lead(seq) OVER by_key IS NULL AS is_latest
FROM filled WHERE fields IS NOT NULL
WINDOW by_key AS (PARTITION BY _id ORDER BY seq)
