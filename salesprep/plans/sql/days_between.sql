SELECT row_id, order_date, ship_date, CAST(ship_date - order_date AS INT) AS days_to_ship,
       CAST(year(order_date) AS INT) AS year_of_sale
FROM orders_union
