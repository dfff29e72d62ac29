SELECT DISTINCT ON (feed, row_id) feed, row_id, order_id, product_id, region, state, product_name, sales,
       quantity, discount, profit, order_date, ship_date
FROM feed_lines
