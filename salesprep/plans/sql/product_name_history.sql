WITH named AS (
  SELECT product_id, order_date, lower(trim(regexp_replace(product_name, '[\s\x{00A0}\x{2000}-\x{200A}]+', ' ', 'g'))) AS name
  FROM (SELECT product_id, order_date, product_name FROM central_clean
        UNION ALL SELECT product_id, order_date, product_name FROM feed_lines WHERE feed <> 'orders_central')
  WHERE product_name IS NOT NULL AND order_date IS NOT NULL
), counts AS (
  SELECT product_id, order_date, name, count(*) AS n FROM named GROUP BY ALL
), days AS (
  SELECT product_id, order_date, arg_min(name, (-n, name)) AS name FROM counts GROUP BY 1, 2
), starts AS (
  SELECT *, lag(name) OVER (PARTITION BY product_id ORDER BY order_date) AS before FROM days
)
SELECT product_id, name AS product_name, order_date AS valid_from,
       CAST(lead(order_date) OVER (PARTITION BY product_id ORDER BY order_date) - 1 AS DATE) AS valid_to
FROM starts WHERE name IS DISTINCT FROM before
