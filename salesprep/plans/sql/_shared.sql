-- Shared building blocks for the DuckDB statements of the order queries:
-- each conformed feed, both unions, both detail tables, the long quota sheet
-- and the catalog summary, expressed directly over the six source tables.
central_clean AS (
  SELECT CAST(row_id AS BIGINT) AS row_id, order_id, product_id,
         'Central' AS region,
         CASE state WHEN 'California' THEN 'CA' WHEN 'New York' THEN 'NY' ELSE state END AS state,
         product AS product_name,
         TRY_CAST(regexp_replace(sales, '[^0-9.]', '', 'g') AS DOUBLE) AS sales,
         CAST(quantity AS INT) AS quantity, CAST(discounts AS DOUBLE) AS discount,
         CAST(profit AS DOUBLE) AS profit,
         CASE WHEN order_year BETWEEN 1000 AND 9999 AND order_month BETWEEN 1 AND 12 AND order_day >= 1
              THEN TRY_CAST(printf('%04d-%02d-%02d', order_year, order_month, order_day) AS DATE) END AS order_date,
         CASE WHEN ship_year BETWEEN 1000 AND 9999 AND ship_month BETWEEN 1 AND 12 AND ship_day >= 1
              THEN TRY_CAST(printf('%04d-%02d-%02d', ship_year, ship_month, ship_day) AS DATE) END AS ship_date,
         state AS raw_state, region AS raw_region, sales AS raw_sales
  FROM orders_central
),
east_conformed AS (
  SELECT CAST(row_id AS BIGINT) AS row_id, order_id, product_id, region, state, product_name,
         CASE WHEN regexp_full_match(trim(sales), '-?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(trim(sales) AS DOUBLE) END AS sales,
         CASE WHEN regexp_full_match(trim(quantity), '-?[0-9]+') THEN TRY_CAST(trim(quantity) AS INT) END AS quantity,
         CASE WHEN regexp_full_match(trim(discount), '-?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(trim(discount) AS DOUBLE) END AS discount,
         CASE WHEN regexp_full_match(trim(profit), '-?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(trim(profit) AS DOUBLE) END AS profit,
         CASE WHEN regexp_full_match(trim(order_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(trim(order_date) AS DATE) END AS order_date,
         CASE WHEN regexp_full_match(trim(ship_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(trim(ship_date) AS DATE) END AS ship_date
  FROM orders_east
),
feed_lines AS (
  SELECT 'orders_central' AS feed, row_id, order_id, product_id, region, state, product_name, sales,
         quantity, discount, profit, order_date, ship_date
  FROM central_clean WHERE order_id IS NOT NULL
  UNION ALL
  SELECT 'orders_west', row_id, order_id, product_id, region, state, product_name, sales, quantity,
         discount, profit, order_date, ship_date FROM orders_west
  UNION ALL
  SELECT 'orders_east', row_id, order_id, product_id, region, state, product_name, sales, quantity,
         discount, profit, order_date, ship_date FROM east_conformed
  UNION ALL
  SELECT 'orders_south', row_id, order_id, product_id, region, state, product_name, sales, quantity,
         discount, profit, order_date, ship_date FROM orders_south
),
orders_union AS (
  SELECT row_id, order_id, product_id, region, state, product_name, sales, quantity, discount,
         profit, order_date, ship_date
  FROM feed_lines
),
file_orders_union AS (
  SELECT row_id, order_id, product_id,
         coalesce(raw_region, 'Central') AS region,
         CASE raw_state WHEN 'California' THEN 'CA' WHEN 'New York' THEN 'NY' WHEN 'Texas' THEN 'TX'
              WHEN 'Florida' THEN 'FL' WHEN 'Illinois' THEN 'IL' WHEN 'Pennsylvania' THEN 'PA'
              WHEN 'Ohio' THEN 'OH' WHEN 'Georgia' THEN 'GA' WHEN 'North Carolina' THEN 'NC'
              ELSE raw_state END AS state,
         product_name,
         CASE WHEN regexp_full_match(trim(raw_sales), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN TRY_CAST(trim(raw_sales) AS DOUBLE) END AS sales,
         quantity, discount, profit, order_date, ship_date
  FROM central_clean WHERE order_id IS NOT NULL
  UNION ALL
  SELECT row_id, order_id, product_id, region, state, product_name, sales, quantity, discount,
         profit, order_date, ship_date
  FROM feed_lines WHERE feed <> 'orders_central'
),
sales_detail AS (
  SELECT l.row_id, l.order_id, l.product_id, l.region, l.state, l.product_name, l.sales, l.quantity,
         l.discount, l.profit, l.order_date, l.ship_date, c.claim_id, c.return_reason, c.reported_at,
         CASE WHEN c.return_reason IS NOT NULL THEN 'Yes' ELSE 'No' END AS returned,
         CAST(l.ship_date - l.order_date AS INT) AS days_to_ship,
         CAST(year(l.order_date) AS INT) AS year_of_sale,
         string_split(c.notes, '-')[1] AS return_notes,
         trim(string_split(c.notes, '-')[2]) AS approver
  FROM (SELECT row_id, order_id, product_id, region, state, product_name, sales, quantity,
               coalesce(discount, 0) AS discount, profit, order_date, ship_date
        FROM orders_union WHERE NOT (coalesce(discount, 0) BETWEEN 17 AND 18)) l
  LEFT JOIN return_claims c ON l.order_id = c.order_id AND l.product_id = c.product_id
),
returns_detail AS (
  SELECT c.order_id, c.product_id, c.claim_id, c.return_reason, c.notes, c.reported_at,
         l.row_id, l.region, l.state, l.product_name, l.sales, l.quantity,
         coalesce(l.discount, 0) AS discount, l.profit, l.order_date, l.ship_date,
         c.return_reason IS NOT NULL AS returned,
         CAST(l.ship_date - l.order_date AS INT) AS days_to_ship,
         CAST(year(l.order_date) AS INT) AS year_of_sale
  FROM return_claims c
  LEFT JOIN file_orders_union l ON c.order_id = l.order_id AND c.product_id = l.product_id
),
quota_long AS (
  SELECT region, 2014 AS year, CAST(y2014 AS BIGINT) AS quota FROM region_quota
  UNION ALL SELECT region, 2015, CAST(y2015 AS BIGINT) FROM region_quota
  UNION ALL SELECT region, 2016, CAST(y2016 AS BIGINT) FROM region_quota
  UNION ALL SELECT region, 2017, CAST(y2017 AS BIGINT) FROM region_quota
  UNION ALL SELECT region, 2018, CAST(y2018 AS BIGINT) FROM region_quota
),
annual_totals AS (
  SELECT region, year_of_sale, sum(profit) AS total_profit, sum(sales) AS total_sales,
         CAST(sum(quantity) AS BIGINT) AS total_quantity, avg(discount) AS average_discount
  FROM sales_detail GROUP BY region, year_of_sale
),
annual_vs_quota AS (
  SELECT t.region, t.year_of_sale, t.total_profit, t.total_sales, t.total_quantity,
         t.average_discount, q.quota
  FROM annual_totals t
  JOIN quota_long q ON t.region = q.region AND t.year_of_sale = q.year AND q.year BETWEEN 2015 AND 2018
),
returns_annual AS (
  SELECT region, year_of_sale, sum(profit) AS total_profit, sum(sales) AS total_sales,
         CAST(sum(quantity) AS BIGINT) AS total_quantity, avg(discount) AS average_discount
  FROM returns_detail GROUP BY region, year_of_sale
)
