SELECT region, count(*) AS lines, count(DISTINCT order_id) AS orders, min(order_date) AS first_order,
       max(order_date) AS last_order, count(*) FILTER (WHERE order_date IS NULL) AS undated_lines
FROM orders_union GROUP BY region
