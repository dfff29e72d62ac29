WITH lines AS (
  SELECT DISTINCT ON (feed, row_id) region, order_date, ship_date FROM feed_lines WHERE order_date IS NOT NULL
), days AS (
  SELECT region, CAST(unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY)) AS DATE) AS day
  FROM lines GROUP BY region
), grouped AS (
  SELECT region, order_date, ship_date, count(*) AS n FROM lines GROUP BY ALL
)
SELECT d.region, d.day, CAST(coalesce(sum(g.n), 0) AS BIGINT) AS open_lines,
       CAST(coalesce(sum(g.n) FILTER (WHERE g.order_date < d.day - 30), 0) AS BIGINT) AS overdue_lines
FROM days d LEFT JOIN grouped g ON d.region IS NOT DISTINCT FROM g.region AND g.order_date <= d.day
  AND (g.ship_date > d.day OR g.ship_date IS NULL)
GROUP BY d.region, d.day
