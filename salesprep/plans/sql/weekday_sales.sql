SELECT region, CAST(isodow(order_date) AS INT) AS weekday, count(*) AS lines, sum(sales) AS total_sales
FROM orders_union WHERE order_date IS NOT NULL GROUP BY 1, 2
