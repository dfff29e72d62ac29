SELECT row_id, order_id, product_id, region, sales, coalesce(discount, 0) AS discount
FROM orders_union WHERE coalesce(discount, 0) BETWEEN 17 AND 18
