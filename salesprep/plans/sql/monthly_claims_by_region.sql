SELECT region, CAST(date_trunc('month', CAST(reported_at AS DATE)) AS DATE) AS report_month,
       count(DISTINCT claim_id) AS claims, sum(sales) AS claimed_sales
FROM returns_detail GROUP BY 1, 2
