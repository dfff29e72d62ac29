SELECT * FROM orders_central WHERE order_id IS NOT NULL
