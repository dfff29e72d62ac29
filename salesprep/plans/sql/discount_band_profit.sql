SELECT region, band, count(*) AS lines, sum(sales) AS total_sales, sum(profit) AS total_profit,
       CASE WHEN sum(sales) IS NOT NULL AND sum(sales) <> 0 THEN sum(profit) / sum(sales) END AS margin
FROM (SELECT *, CASE WHEN discount IS NULL OR discount <= 0 THEN 'none' WHEN discount <= 10 THEN '0-10'
                     WHEN discount <= 20 THEN '10-20' WHEN discount <= 30 THEN '20-30' ELSE '30+' END AS band
      FROM orders_union) b
GROUP BY region, band
