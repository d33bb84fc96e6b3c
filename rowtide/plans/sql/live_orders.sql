SELECT * EXCLUDE (_id) FROM live_orders
