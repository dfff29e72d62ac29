WITH flagged AS (
  SELECT product_id, CAST(date_trunc('month', ship_date) AS DATE) AS month,
         coalesce((order_id, product_id) IN (SELECT (order_id, product_id) FROM return_claims WHERE return_reason IS NOT NULL), false) AS returned
  FROM (SELECT DISTINCT ON (feed, row_id) * FROM feed_lines) WHERE ship_date IS NOT NULL
), batches AS (
  SELECT product_id, month, count(*) AS lines, count(*) FILTER (WHERE returned) AS returned_lines FROM flagged GROUP BY ALL
), rated AS (
  SELECT *, sum(returned_lines) OVER (PARTITION BY product_id) / sum(lines) OVER (PARTITION BY product_id) AS usual_rate FROM batches
), judged AS (
  SELECT *, CASE WHEN usual_rate >= 1 THEN 1 ELSE list_sum(list_transform(range(returned_lines, lines + 1), lambda i:
           exp(lgamma(lines + 1) - lgamma(i + 1) - lgamma(lines - i + 1) + i * ln(usual_rate) + (lines - i) * ln(1 - usual_rate)))) END AS chance
  FROM rated WHERE returned_lines > 0
)
SELECT product_id, month, CAST(lines AS BIGINT) AS lines, CAST(returned_lines AS BIGINT) AS returned_lines, usual_rate, chance
FROM judged WHERE chance < 0.001
