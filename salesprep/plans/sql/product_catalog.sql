WITH all_lines AS (
  SELECT product_id, product_name, order_date FROM central_clean
  UNION ALL SELECT product_id, product_name, order_date FROM feed_lines WHERE feed <> 'orders_central'
), per_name AS (
  SELECT product_id, product_name, count(*) AS n, min(order_date) AS f, max(order_date) AS l
  FROM all_lines GROUP BY 1, 2
)
SELECT product_id, arg_min(product_name, (-n, product_name)) FILTER (WHERE product_name IS NOT NULL) AS product_name,
       CAST(sum(n) AS BIGINT) AS lines, min(f) AS first_order, max(l) AS last_order
FROM per_name GROUP BY 1
