SELECT row_id, concat_ws('-', order_year, order_month, order_day) AS order_date_text,
       concat_ws('-', ship_year, ship_month, ship_day) AS ship_date_text
FROM orders_central
