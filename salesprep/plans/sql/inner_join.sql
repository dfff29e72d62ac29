SELECT t.region, t.year_of_sale, t.total_profit, t.total_sales, t.total_quantity, t.average_discount, q.quota
FROM annual_totals t JOIN quota_long q ON t.region = q.region AND t.year_of_sale = q.year
