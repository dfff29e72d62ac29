SELECT row_id, sales, regexp_replace(sales, '[^0-9.]', '', 'g') AS sales_digits FROM orders_central
