SELECT log_partition, log_offset, log_ts::DATE AS log_date, _id AS order_detail_id,
       image.order_id, image.product_id, image.unit_price, image.quantity, image.discount,
       cdc_changed, cdc_time, lsn, tx_id
FROM line_messages WHERE op <> 'r'
