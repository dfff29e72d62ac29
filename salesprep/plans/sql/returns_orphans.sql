SELECT c.claim_id, c.order_id, c.product_id, c.return_reason, c.reported_at,
       EXISTS (SELECT 1 FROM orders_union o WHERE o.order_id = c.order_id) AS known_order
FROM return_claims c
WHERE NOT EXISTS (SELECT 1 FROM orders_union o WHERE o.order_id = c.order_id AND o.product_id = c.product_id)
