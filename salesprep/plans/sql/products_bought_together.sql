WITH items AS (SELECT DISTINCT order_id, product_id FROM orders_union WHERE order_id IS NOT NULL),
held AS (SELECT product_id, count(*) AS orders FROM items GROUP BY 1),
pairs AS (
  SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_together
  FROM items a JOIN items b ON a.order_id = b.order_id AND a.product_id < b.product_id
  GROUP BY 1, 2 HAVING count(*) >= 10
)
SELECT p.*, a.orders AS orders_a, b.orders AS orders_b,
       orders_together * (SELECT count(DISTINCT order_id) FROM items) / (a.orders * b.orders) AS lift
FROM pairs p JOIN held a ON product_a = a.product_id JOIN held b ON product_b = b.product_id
