SELECT region, state, count(*) AS lines, sum(sales) AS total_sales, sum(profit) AS total_profit
FROM orders_union GROUP BY 1, 2
