WITH both_rules AS (
  SELECT order_id, product_id, coalesce(discount, 0) BETWEEN 17 AND 18 AS left_out,
         region AS c_region, state AS c_state, sales AS c_sales,
         coalesce(raw_region, 'Central') AS f_region,
         CASE raw_state WHEN 'California' THEN 'CA' WHEN 'New York' THEN 'NY' WHEN 'Texas' THEN 'TX'
              WHEN 'Florida' THEN 'FL' WHEN 'Illinois' THEN 'IL' WHEN 'Pennsylvania' THEN 'PA'
              WHEN 'Ohio' THEN 'OH' WHEN 'Georgia' THEN 'GA' WHEN 'North Carolina' THEN 'NC'
              ELSE raw_state END AS f_state,
         CASE WHEN regexp_full_match(trim(raw_sales), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN TRY_CAST(trim(raw_sales) AS DOUBLE) END AS f_sales
  FROM central_clean WHERE order_id IS NOT NULL
  UNION ALL
  SELECT order_id, product_id, coalesce(discount, 0) BETWEEN 17 AND 18, region, state, sales, region, state, sales
  FROM feed_lines WHERE feed <> 'orders_central'
), pairs AS (
  SELECT l.*, c.claim_id FROM both_rules l
  LEFT JOIN return_claims c ON l.order_id = c.order_id AND l.product_id = c.product_id
), present AS (
  SELECT * FROM pairs WHERE claim_id IS NOT NULL AND NOT left_out
)
SELECT 'orphan_claim' AS difference, count(*) AS rows, CAST(NULL AS DOUBLE) AS file_sales, CAST(NULL AS DOUBLE) AS catalog_sales
FROM return_claims c WHERE NOT EXISTS (SELECT 1 FROM orders_union l WHERE l.order_id = c.order_id AND l.product_id = c.product_id)
UNION ALL SELECT 'excluded_discount', count(*), sum(f_sales), NULL FROM pairs WHERE claim_id IS NOT NULL AND left_out
UNION ALL SELECT 'unclaimed_line', count(*), NULL, sum(c_sales) FROM pairs WHERE claim_id IS NULL AND NOT left_out
UNION ALL SELECT 'region', count(*), sum(f_sales), sum(c_sales) FROM present WHERE f_region IS DISTINCT FROM c_region
UNION ALL SELECT 'state', count(*), sum(f_sales), sum(c_sales) FROM present WHERE f_state IS DISTINCT FROM c_state
UNION ALL SELECT 'sales', count(*), sum(f_sales), sum(c_sales) FROM present WHERE f_sales IS DISTINCT FROM c_sales
