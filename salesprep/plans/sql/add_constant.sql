SELECT row_id, order_id, 'Central' AS region FROM orders_central
