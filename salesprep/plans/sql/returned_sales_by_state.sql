SELECT state, count(DISTINCT claim_id) AS claims, sum(sales) AS returned_sales,
       CAST(sum(quantity) AS BIGINT) AS returned_quantity
FROM returns_detail GROUP BY 1
