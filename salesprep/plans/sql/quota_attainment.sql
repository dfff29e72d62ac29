SELECT region, year_of_sale, total_sales, quota,
       CASE WHEN quota IS NOT NULL AND quota <> 0 THEN total_sales / quota END AS attainment,
       quota - total_sales AS gap
FROM annual_vs_quota
