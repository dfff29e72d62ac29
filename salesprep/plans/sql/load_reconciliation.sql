SELECT 'delivered' AS stage, count(*) AS rows, sum(sales) AS total_sales
FROM (SELECT sales FROM central_clean UNION ALL SELECT sales FROM feed_lines WHERE feed <> 'orders_central') d
UNION ALL SELECT 'union', count(*), sum(sales) FROM orders_union
UNION ALL SELECT 'detail', count(*), sum(sales) FROM sales_detail
UNION ALL SELECT 'summary', count(*), sum(total_sales) FROM annual_vs_quota
