SELECT region, year_of_sale, count(*) AS lines, count(*) FILTER (WHERE is_returned) AS returned_lines,
       count(*) FILTER (WHERE is_returned) / count(*) AS return_rate
FROM (SELECT l.region, CAST(year(l.order_date) AS INT) AS year_of_sale, r.order_id IS NOT NULL AS is_returned
      FROM orders_union l LEFT JOIN (SELECT DISTINCT order_id, product_id FROM return_claims WHERE return_reason IS NOT NULL) r ON l.order_id = r.order_id AND l.product_id = r.product_id) f
GROUP BY 1, 2
