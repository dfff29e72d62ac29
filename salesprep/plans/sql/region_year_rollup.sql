SELECT 'region_year' AS level, region, CAST(year(order_date) AS INT) AS year_of_sale, count(*) AS lines,
       sum(sales) AS total_sales
FROM orders_union GROUP BY 2, 3
UNION ALL
SELECT 'region', region, CAST(NULL AS INT), count(*), sum(sales) FROM orders_union GROUP BY 2
UNION ALL
SELECT 'all', CAST(NULL AS VARCHAR), CAST(NULL AS INT), count(*), sum(sales) FROM orders_union
