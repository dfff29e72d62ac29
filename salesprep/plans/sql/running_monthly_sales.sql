WITH m AS (
  SELECT region, CAST(date_trunc('month', order_date) AS DATE) AS month, sum(sales) AS month_sales
  FROM orders_union WHERE region IS NOT NULL AND order_date IS NOT NULL GROUP BY 1, 2
)
SELECT region, month, month_sales,
       sum(month_sales) OVER (PARTITION BY region, year(month) ORDER BY month
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ytd_sales
FROM m
