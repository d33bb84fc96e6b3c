WITH field_values AS (
    SELECT *, unnest(['customer_name', 'address', 'phone', 'order_date', 'status']) AS field_name,
           unnest([
               image.customer_name, image.address, image.phone, epoch_us(image.order_date)::VARCHAR, image.status
           ]) AS new_value
    FROM order_messages WHERE op <> 'd'
)
SELECT log_partition, log_offset, field_name, _id AS order_id,
       lag(new_value) OVER by_field AS old_value, new_value, cdc_time
FROM field_values
WINDOW by_field AS (PARTITION BY _id, field_name ORDER BY seq)
QUALIFY op <> 'r' AND row_number() OVER by_field > 1 AND old_value IS DISTINCT FROM new_value
