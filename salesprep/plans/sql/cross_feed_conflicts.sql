SELECT order_id, product_id, list_sort(list_distinct(list(feed))) AS feeds,
       list_sort(list_distinct(list(region))) AS regions
FROM feed_lines WHERE order_id IS NOT NULL
GROUP BY 1, 2 HAVING count(DISTINCT feed) >= 2
