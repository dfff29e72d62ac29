WITH judged AS (
  SELECT *, sales / (quantity * (1 - coalesce(discount, 0) / 100)) AS unit_price
  FROM (SELECT DISTINCT ON (feed, row_id) * FROM feed_lines)
  WHERE sales IS NOT NULL AND quantity > 0 AND coalesce(discount, 0) < 100
), usual AS (
  SELECT product_id, median(unit_price) AS usual_price FROM judged GROUP BY product_id
)
SELECT feed, row_id, order_id, product_id, sales, unit_price, usual_price,
       usual_price * quantity * (1 - coalesce(discount, 0) / 100) AS expected_sales
FROM judged JOIN usual USING (product_id)
WHERE usual_price > 0 AND (unit_price < usual_price / 3 OR unit_price > 3 * usual_price)
