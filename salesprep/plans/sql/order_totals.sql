SELECT order_id, count(*) AS lines, count(DISTINCT product_id) AS products,
       CAST(sum(quantity) AS BIGINT) AS total_quantity, sum(sales) AS total_sales, sum(profit) AS total_profit,
       min(order_date) AS order_date, max(ship_date) AS last_ship_date, count(DISTINCT region) AS regions
FROM orders_union WHERE order_id IS NOT NULL GROUP BY order_id
