WITH all_rows AS (
  SELECT feed, row_id, order_id, order_date FROM feed_lines
  UNION ALL SELECT 'orders_central', row_id, order_id, order_date FROM central_clean WHERE order_id IS NULL
), per_row AS (
  SELECT feed, row_id, any_value(order_id) AS order_id, max(order_date) AS order_date FROM all_rows GROUP BY 1, 2
), w AS (
  SELECT *, max(order_date) OVER (PARTITION BY feed ORDER BY row_id
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest_before
  FROM per_row
)
SELECT feed, row_id, order_id, order_date, latest_before, CAST(latest_before - order_date AS INT) AS days_late
FROM w WHERE order_date IS NOT NULL AND latest_before - order_date > 30
