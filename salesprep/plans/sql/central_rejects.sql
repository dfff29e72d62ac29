WITH r AS (
  SELECT o.row_id, o.order_id, o.sales, o.order_year, o.order_month, o.order_day, o.ship_month, o.ship_day,
         CASE WHEN order_year BETWEEN 1000 AND 9999 AND order_month BETWEEN 1 AND 12 AND order_day >= 1
              THEN TRY_CAST(printf('%04d-%02d-%02d', order_year, order_month, order_day) AS DATE) END AS od,
         CASE WHEN ship_year BETWEEN 1000 AND 9999 AND ship_month BETWEEN 1 AND 12 AND ship_day >= 1
              THEN TRY_CAST(printf('%04d-%02d-%02d', ship_year, ship_month, ship_day) AS DATE) END AS sd,
         TRY_CAST(regexp_replace(o.sales, '[^0-9.]', '', 'g') AS DOUBLE) AS sv
  FROM orders_central o
)
SELECT row_id, 'null_order_id' AS reason, order_id, sales, order_year, order_month, order_day FROM r WHERE order_id IS NULL
UNION ALL SELECT row_id, 'bad_order_date', order_id, sales, order_year, order_month, order_day FROM r WHERE od IS NULL
UNION ALL SELECT row_id, 'bad_ship_date', order_id, sales, order_year, order_month, order_day FROM r
  WHERE sd IS NULL AND ship_month IS NOT NULL AND ship_day IS NOT NULL
UNION ALL SELECT row_id, 'bad_sales', order_id, sales, order_year, order_month, order_day FROM r
  WHERE sv IS NULL OR regexp_matches(sales, '[-eE]')
