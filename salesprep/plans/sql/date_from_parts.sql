SELECT row_id, order_date, ship_date FROM central_clean
