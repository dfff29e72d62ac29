SELECT region, year_of_sale, CAST(rank AS INT) AS rank, product_id, total_sales FROM (
  SELECT *, row_number() OVER (PARTITION BY region, year_of_sale
                               ORDER BY total_sales DESC NULLS LAST, product_id ASC) AS rank
  FROM (SELECT region, CAST(year(order_date) AS INT) AS year_of_sale, product_id, sum(sales) AS total_sales
        FROM orders_union GROUP BY 1, 2, 3) t
) r WHERE rank <= 10
