SELECT * FROM orders_union
