SELECT l.log_partition, l.log_offset, o.log_partition AS order_partition, o.log_offset AS order_offset,
       l._id AS order_detail_id, l.image.order_id, o.image.customer_name
FROM (FROM line_messages WHERE op = 'c') l
LEFT JOIN (FROM order_messages WHERE op = 'c') o
  ON o._id = l.image.order_id AND o.log_ts BETWEEN l.log_ts - INTERVAL 1 HOUR AND l.log_ts + INTERVAL 1 HOUR
