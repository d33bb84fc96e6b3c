WITH readable AS (
    SELECT collection, seq,
           CASE WHEN json_type(envelope, '$.before') = 'OBJECT' THEN {
               order_id: TRY_CAST(envelope ->> '$.before.order_id' AS BIGINT),
               customer_name: envelope ->> '$.before.customer_name',
               address: envelope ->> '$.before.address',
               phone: envelope ->> '$.before.phone',
               order_date: TRY_CAST(envelope ->> '$.before.order_date' AS BIGINT),
               status: envelope ->> '$.before.status'
           } END AS "before",
           CASE WHEN json_type(envelope, '$.after') = 'OBJECT' THEN {
               order_id: TRY_CAST(envelope ->> '$.after.order_id' AS BIGINT),
               customer_name: envelope ->> '$.after.customer_name',
               address: envelope ->> '$.after.address',
               phone: envelope ->> '$.after.phone',
               order_date: TRY_CAST(envelope ->> '$.after.order_date' AS BIGINT),
               status: envelope ->> '$.after.status'
           } END AS "after",
           op, cdc_time, commit_time, lsn, tx_id
    FROM messages WHERE message_class NOT IN ('tombstone', 'corrupt')
)
SELECT log_partition, log_offset, readable.* EXCLUDE (collection, seq)
FROM envelopes LEFT JOIN readable USING (collection, seq)
WHERE collection = 'orders'
