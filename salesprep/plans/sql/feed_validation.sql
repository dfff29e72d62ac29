WITH v AS (
  SELECT 'orders_central' AS feed, row_id, order_id, raw_region AS region, order_date, ship_date, sales,
         'Central' AS expected FROM central_clean
  UNION ALL SELECT 'orders_west', row_id, order_id, region, order_date, ship_date, sales, 'West' FROM orders_west
  UNION ALL SELECT 'orders_east', row_id, order_id, region, order_date, ship_date, sales, 'East' FROM east_conformed
  UNION ALL SELECT 'orders_south', row_id, order_id, region, order_date, ship_date, sales, 'South' FROM orders_south
), c AS (
  SELECT feed, count(*) AS total_rows,
         count(*) FILTER (WHERE order_id IS NULL) AS null_order_id,
         count(*) FILTER (WHERE order_date IS NULL) AS bad_order_date,
         count(*) FILTER (WHERE ship_date IS NULL) AS bad_ship_date,
         count(*) FILTER (WHERE sales IS NULL) AS bad_sales,
         count(*) FILTER (WHERE ship_date < order_date) AS ship_before_order,
         count(*) - count(DISTINCT row_id) AS repeated_row,
         count(*) FILTER (WHERE region IS NULL OR region <> expected) AS wrong_region
  FROM v GROUP BY feed
)
SELECT feed, 'null_order_id' AS "check", null_order_id AS bad_rows, total_rows FROM c
UNION ALL SELECT feed, 'bad_order_date', bad_order_date, total_rows FROM c
UNION ALL SELECT feed, 'bad_ship_date', bad_ship_date, total_rows FROM c
UNION ALL SELECT feed, 'bad_sales', bad_sales, total_rows FROM c
UNION ALL SELECT feed, 'ship_before_order', ship_before_order, total_rows FROM c
UNION ALL SELECT feed, 'repeated_row', repeated_row, total_rows FROM c
UNION ALL SELECT feed, 'wrong_region', wrong_region, total_rows FROM c
