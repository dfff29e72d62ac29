SELECT region, year_of_sale, band, count(*) AS lines, count(*) FILTER (WHERE is_returned) AS returned_lines,
       count(*) FILTER (WHERE is_returned) / count(*) AS return_rate,
       sum(sales) AS total_sales, sum(profit) AS total_profit,
       CASE WHEN sum(sales) <> 0 THEN sum(profit) / sum(sales) END AS margin
FROM (SELECT region, CAST(year(order_date) AS INT) AS year_of_sale, sales, profit,
             CASE WHEN discount IS NULL OR discount <= 0 THEN 'none' WHEN discount <= 10 THEN '0-10'
                  WHEN discount <= 20 THEN '10-20' WHEN discount <= 30 THEN '20-30' ELSE '30+' END AS band,
             EXISTS (SELECT 1 FROM return_claims c WHERE c.order_id = l.order_id
                     AND c.product_id = l.product_id AND c.return_reason IS NOT NULL) AS is_returned
      FROM orders_union l) b
GROUP BY region, year_of_sale, band
