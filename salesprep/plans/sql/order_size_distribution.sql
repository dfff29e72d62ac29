WITH per_line AS (
  SELECT DISTINCT order_id, feed, row_id, region FROM feed_lines WHERE order_id IS NOT NULL
), per_region AS (
  SELECT order_id, region, count(*) AS n FROM per_line GROUP BY 1, 2
), per_order AS (
  SELECT order_id, sum(n) AS lines,
         arg_min(region, (-n, region)) FILTER (WHERE region IS NOT NULL) AS region
  FROM per_region GROUP BY order_id
)
SELECT region, CAST(lines AS BIGINT) AS lines, count(*) AS orders FROM per_order GROUP BY 1, 2
