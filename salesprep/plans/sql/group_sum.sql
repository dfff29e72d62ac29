SELECT region, year_of_sale, total_profit, total_sales, total_quantity FROM annual_totals
