SELECT product_id, count(*) AS lines, CAST(sum(quantity) AS BIGINT) AS total_quantity,
       sum(sales) AS total_sales, sum(profit) AS total_profit,
       CASE WHEN sum(sales) IS NOT NULL AND sum(sales) <> 0 THEN sum(profit) / sum(sales) END AS margin
FROM orders_union GROUP BY product_id
