SELECT row_id, order_id, order_year, order_month, order_day, ship_year, ship_month, ship_day, product_id,
       product AS product_name, state, region, sales, quantity, discounts AS discount, profit
FROM orders_central
