SELECT region, year_of_sale, count(*) AS rows FROM sales_detail GROUP BY 1, 2
