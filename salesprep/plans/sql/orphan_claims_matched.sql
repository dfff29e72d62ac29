WITH orphans AS (
  SELECT DISTINCT ON (claim_id) claim_id, order_id, product_id, CAST(reported_at AS DATE) AS day,
         order_id IN (SELECT order_id FROM orders_union WHERE order_id IS NOT NULL) AS known_order,
         CASE left(order_id, 3) WHEN 'CE-' THEN 'orders_central' WHEN 'WE-' THEN 'orders_west'
              WHEN 'EA-' THEN 'orders_east' WHEN 'SO-' THEN 'orders_south' END AS home
  FROM return_claims c
  WHERE NOT EXISTS (SELECT 1 FROM orders_union o WHERE o.order_id = c.order_id AND o.product_id = c.product_id)
), unnamed AS (
  SELECT DISTINCT ON (feed, row_id) * FROM (
    SELECT 'orders_central' AS feed, row_id, product_id, order_date, ship_date FROM central_clean WHERE order_id IS NULL
    UNION ALL SELECT feed, row_id, product_id, order_date, ship_date FROM feed_lines WHERE order_id IS NULL)
)
SELECT DISTINCT ON (o.claim_id) o.claim_id, o.order_id, o.product_id, o.known_order, u.feed, u.row_id, u.order_date, u.ship_date
FROM orphans o LEFT JOIN unnamed u ON u.product_id = o.product_id AND u.feed = o.home AND u.ship_date <= o.day
  AND CASE WHEN o.known_order THEN EXISTS (SELECT 1 FROM orders_union k WHERE k.order_id = o.order_id AND k.order_date = u.order_date)
           ELSE CAST(year(u.order_date) AS VARCHAR) = string_split(o.order_id, '-')[2] END
ORDER BY o.claim_id, u.ship_date DESC NULLS LAST, u.row_id
