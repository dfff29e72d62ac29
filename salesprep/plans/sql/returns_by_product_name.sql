WITH spelled AS (
  SELECT product_id, lower(trim(regexp_replace(product_name, '\s+', ' ', 'g'))) AS name, count(*) AS n
  FROM orders_union GROUP BY 1, 2
), taken AS (
  SELECT product_id, name FROM spelled WHERE name IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY n DESC, name) = 1
), rows AS (
  SELECT product_id, 1 AS line, NULL AS claim_id FROM orders_union
  UNION ALL SELECT product_id, 0, claim_id FROM return_claims
)
SELECT t.name AS product_name, count(DISTINCT r.product_id) AS products, CAST(sum(line) AS BIGINT) AS lines,
       count(DISTINCT claim_id) AS claims,
       CASE WHEN sum(line) > 0 THEN count(DISTINCT claim_id) / sum(line) END AS claim_rate
FROM rows r LEFT JOIN taken t ON r.product_id = t.product_id
GROUP BY 1
