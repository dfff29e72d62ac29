WITH yearly AS (
  SELECT region, product_id, year(order_date) AS y, coalesce(sum(sales), 0) AS s, coalesce(sum(quantity), 0) AS u
  FROM orders_union WHERE region IS NOT NULL AND order_date IS NOT NULL GROUP BY ALL
), years AS (
  SELECT DISTINCT region, y FROM yearly WHERE (region, y - 1) IN (SELECT (region, y) FROM yearly)
), both_years AS (
  SELECT y.region, y.y, p.product_id, coalesce(n.s, 0) AS now_s, coalesce(n.u, 0) AS now_u, coalesce(b.s, 0) AS old_s, coalesce(b.u, 0) AS old_u
  FROM years y
  JOIN (SELECT DISTINCT region, product_id FROM yearly) p ON p.region = y.region
  LEFT JOIN yearly n ON n.region = y.region AND n.product_id = p.product_id AND n.y = y.y
  LEFT JOIN yearly b ON b.region = y.region AND b.product_id = p.product_id AND b.y = y.y - 1
), split AS (
  SELECT region, y, sum(old_s) AS sales_before, sum(now_s) AS sales_now,
         coalesce(sum(old_s) FILTER (WHERE NOT (now_u > 0 AND old_u > 0)), 0) AS dropped_sales,
         coalesce(sum(now_s) FILTER (WHERE NOT (now_u > 0 AND old_u > 0)), 0) AS new_sales,
         coalesce(sum(now_u * old_s / old_u) FILTER (WHERE now_u > 0 AND old_u > 0), 0) AS repriced_sales,
         coalesce(sum(old_s) FILTER (WHERE now_u > 0 AND old_u > 0), 0) AS kept_before,
         coalesce(sum(now_s) FILTER (WHERE now_u > 0 AND old_u > 0), 0) AS kept_now
  FROM both_years GROUP BY region, y
)
SELECT region, CAST(y AS INT) AS year_of_sale, sales_before, sales_now, dropped_sales, new_sales, repriced_sales,
       repriced_sales / nullif(kept_before, 0) AS volume_index, kept_now / nullif(repriced_sales, 0) AS price_index
FROM split
