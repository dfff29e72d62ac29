SELECT region, year_of_sale, average_discount FROM annual_totals
