SELECT row_id, order_id, region, order_date, ship_date, CAST(ship_date - order_date AS INT) AS days_to_ship,
       CASE WHEN ship_date - order_date < 0 THEN 'early' ELSE 'slow' END AS kind
FROM orders_union
WHERE order_date IS NOT NULL AND ship_date IS NOT NULL
  AND (ship_date - order_date < 0 OR ship_date - order_date > 30)
