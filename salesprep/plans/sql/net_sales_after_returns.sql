SELECT region, year_of_sale, coalesce(sum(sales), 0) AS gross_sales,
       coalesce(sum(sales) FILTER (WHERE is_returned), 0) AS returned_sales,
       coalesce(sum(sales), 0) - coalesce(sum(sales) FILTER (WHERE is_returned), 0) AS net_sales
FROM (SELECT l.region, CAST(year(l.order_date) AS INT) AS year_of_sale, l.sales, r.order_id IS NOT NULL AS is_returned
      FROM orders_union l LEFT JOIN (SELECT DISTINCT order_id, product_id FROM return_claims WHERE return_reason IS NOT NULL) r ON l.order_id = r.order_id AND l.product_id = r.product_id) f
GROUP BY 1, 2
