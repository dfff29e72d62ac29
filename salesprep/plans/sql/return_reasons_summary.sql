SELECT region, return_reason, count(DISTINCT claim_id) AS claims, count(*) AS rows, sum(sales) AS returned_sales
FROM returns_detail GROUP BY 1, 2
