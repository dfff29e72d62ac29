SELECT feed, order_id, product_id, count(*) AS rows, count(DISTINCT row_id) AS distinct_rows
FROM feed_lines WHERE order_id IS NOT NULL
GROUP BY 1, 2, 3 HAVING count(*) > 1
