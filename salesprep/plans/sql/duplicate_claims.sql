SELECT order_id, product_id, count(*) AS claims, count(DISTINCT claim_id) AS distinct_claims,
       min(reported_at) AS first_reported, max(reported_at) AS last_reported
FROM return_claims GROUP BY 1, 2 HAVING count(*) > 1
