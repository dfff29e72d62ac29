SELECT * FROM (SELECT row_id, order_id, product_id, region, state, product_name, sales, quantity, coalesce(discount, 0) AS discount, profit, order_date, ship_date FROM orders_union) l WHERE NOT (discount BETWEEN 17 AND 18)
