SELECT region,
       sum(sales) FILTER (WHERE year(order_date) = 2014) AS y2014,
       sum(sales) FILTER (WHERE year(order_date) = 2015) AS y2015,
       sum(sales) FILTER (WHERE year(order_date) = 2016) AS y2016,
       sum(sales) FILTER (WHERE year(order_date) = 2017) AS y2017,
       sum(sales) FILTER (WHERE year(order_date) = 2018) AS y2018
FROM orders_union GROUP BY region
