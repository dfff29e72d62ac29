SELECT * FROM file_orders_union
