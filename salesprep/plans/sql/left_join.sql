SELECT l.order_id, l.product_id, l.row_id, l.region, l.state, l.product_name, l.sales, l.quantity, l.discount,
       l.profit, l.order_date, l.ship_date, c.claim_id, c.return_reason, c.notes, c.reported_at
FROM orders_union l LEFT JOIN return_claims c ON l.order_id = c.order_id AND l.product_id = c.product_id
