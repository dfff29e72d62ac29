SELECT region, CAST(year(order_date) AS INT) AS year_of_sale, count(*) AS lines,
       avg(ship_date - order_date) AS avg_days, CAST(min(ship_date - order_date) AS INT) AS min_days,
       CAST(max(ship_date - order_date) AS INT) AS max_days,
       count(*) FILTER (WHERE ship_date - order_date < 0) AS early_lines,
       count(*) FILTER (WHERE ship_date - order_date > 7) AS slow_lines
FROM orders_union WHERE order_date IS NOT NULL AND ship_date IS NOT NULL GROUP BY 1, 2
