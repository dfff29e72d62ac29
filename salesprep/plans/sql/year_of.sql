SELECT row_id, order_date, CAST(year(order_date) AS INT) AS year_of_sale FROM orders_union
