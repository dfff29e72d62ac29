SELECT region, CAST(date_trunc('month', order_date) AS DATE) AS month, count(*) AS lines,
       sum(sales) AS total_sales, sum(profit) AS total_profit, CAST(sum(quantity) AS BIGINT) AS total_quantity
FROM orders_union GROUP BY 1, 2
