SELECT * FROM (
  SELECT order_id, sum(profit) AS total_profit, sum(sales) AS total_sales, max(discount) AS max_discount,
         count(*) AS lines
  FROM orders_union WHERE order_id IS NOT NULL GROUP BY order_id
) t WHERE total_profit < 0
