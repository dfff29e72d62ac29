WITH t AS (
  SELECT region, CAST(year(order_date) AS INT) AS year_of_sale, sum(sales) AS total_sales
  FROM orders_union WHERE order_date IS NOT NULL GROUP BY 1, 2
)
SELECT region, year_of_sale, total_sales,
       total_sales / sum(total_sales) OVER (PARTITION BY year_of_sale) AS share
FROM t
