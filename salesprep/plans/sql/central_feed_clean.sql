SELECT row_id, order_id, product_id, region, state, product_name, sales, quantity, discount, profit, order_date, ship_date FROM central_clean WHERE order_id IS NOT NULL
