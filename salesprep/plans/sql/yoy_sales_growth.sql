WITH t AS (
  SELECT region, CAST(year(order_date) AS INT) AS year_of_sale, sum(sales) AS total_sales
  FROM orders_union WHERE region IS NOT NULL AND order_date IS NOT NULL GROUP BY 1, 2
)
SELECT a.region, a.year_of_sale, a.total_sales, p.total_sales AS prior_sales,
       CASE WHEN p.total_sales IS NOT NULL AND p.total_sales <> 0 THEN a.total_sales / p.total_sales - 1 END AS growth
FROM t a LEFT JOIN t p ON a.region = p.region AND a.year_of_sale = p.year_of_sale + 1
