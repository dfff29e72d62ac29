SELECT row_id, order_id, product_id, region, state, product_name,
       TRY_CAST(sales AS DOUBLE) AS sales, TRY_CAST(quantity AS INTEGER) AS quantity,
       TRY_CAST(discount AS DOUBLE) AS discount, TRY_CAST(profit AS DOUBLE) AS profit,
       TRY_CAST(order_date AS DATE) AS order_date, TRY_CAST(ship_date AS DATE) AS ship_date
FROM orders_east
