SELECT * EXCLUDE (order_year, order_month, order_day, ship_year, ship_month, ship_day) FROM orders_central
