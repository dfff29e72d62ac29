WITH c AS (SELECT product_id, count(DISTINCT claim_id) AS claims FROM return_claims GROUP BY 1),
l AS (SELECT product_id, count(*) AS lines FROM orders_union GROUP BY 1),
r AS (SELECT c.product_id, c.claims, coalesce(l.lines, 0) AS lines,
             row_number() OVER (ORDER BY c.claims DESC, c.product_id ASC) AS rank
      FROM c LEFT JOIN l ON c.product_id = l.product_id)
SELECT CAST(rank AS INT) AS rank, product_id, claims, CAST(lines AS BIGINT) AS lines,
       CASE WHEN lines <> 0 THEN claims / lines END AS claim_rate
FROM r WHERE rank <= 20
