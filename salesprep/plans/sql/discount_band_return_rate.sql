SELECT band, count(*) AS lines, count(*) FILTER (WHERE is_returned) AS returned_lines,
       count(*) FILTER (WHERE is_returned) / count(*) AS return_rate
FROM (SELECT CASE WHEN l.discount IS NULL OR l.discount <= 0 THEN 'none' WHEN l.discount <= 10 THEN '0-10'
                  WHEN l.discount <= 20 THEN '10-20' WHEN l.discount <= 30 THEN '20-30' ELSE '30+' END AS band,
             r.order_id IS NOT NULL AS is_returned
      FROM orders_union l LEFT JOIN (SELECT DISTINCT order_id, product_id FROM return_claims WHERE return_reason IS NOT NULL) r ON l.order_id = r.order_id AND l.product_id = r.product_id) f
GROUP BY 1
