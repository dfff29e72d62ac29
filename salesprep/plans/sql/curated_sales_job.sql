WITH codes AS (
  SELECT unnest(['AL Alabama', 'AK Alaska', 'AZ Arizona', 'AR Arkansas', 'CA California', 'CO Colorado',
    'CT Connecticut', 'DE Delaware', 'DC District of Columbia', 'FL Florida', 'GA Georgia', 'HI Hawaii', 'ID Idaho',
    'IL Illinois', 'IN Indiana', 'IA Iowa', 'KS Kansas', 'KY Kentucky', 'LA Louisiana', 'ME Maine', 'MD Maryland',
    'MA Massachusetts', 'MI Michigan', 'MN Minnesota', 'MS Mississippi', 'MO Missouri', 'MT Montana', 'NE Nebraska',
    'NV Nevada', 'NH New Hampshire', 'NJ New Jersey', 'NM New Mexico', 'NY New York', 'NC North Carolina',
    'ND North Dakota', 'OH Ohio', 'OK Oklahoma', 'OR Oregon', 'PA Pennsylvania', 'RI Rhode Island',
    'SC South Carolina', 'SD South Dakota', 'TN Tennessee', 'TX Texas', 'UT Utah', 'VT Vermont', 'VA Virginia',
    'WA Washington', 'WV West Virginia', 'WI Wisconsin', 'WY Wyoming']) AS entry
), central_sales AS (
  SELECT DISTINCT ON (row_id) row_id,
         coalesce(CASE WHEN regexp_full_match(trim(raw_sales), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                       THEN TRY_CAST(trim(raw_sales) AS DOUBLE) END, sales) AS exact_sales
  FROM central_clean WHERE order_id IS NOT NULL
), once AS MATERIALIZED (
  SELECT DISTINCT ON (l.feed, l.row_id) l.* REPLACE (CASE WHEN l.feed = 'orders_central' THEN c.exact_sales ELSE l.sales END AS sales),
         CASE left(l.order_id, 3) WHEN 'CE-' THEN 'orders_central' WHEN 'WE-' THEN 'orders_west'
              WHEN 'EA-' THEN 'orders_east' WHEN 'SO-' THEN 'orders_south' ELSE l.feed END AS home
  FROM feed_lines l LEFT JOIN central_sales c ON l.row_id = c.row_id
), kept AS MATERIALIZED (
  SELECT * FROM once o WHERE feed = home OR NOT EXISTS (
    SELECT 1 FROM once h WHERE h.feed = h.home AND h.home = o.home AND h.order_id = o.order_id AND h.product_id = o.product_id)
), claimed AS (
  SELECT order_id, product_id, count(DISTINCT claim_id) AS claims, count(return_reason) > 0 AS with_reason
  FROM return_claims GROUP BY 1, 2
)
SELECT k.feed, k.row_id, k.order_id, k.product_id,
       CASE home WHEN 'orders_central' THEN 'Central' WHEN 'orders_west' THEN 'West' WHEN 'orders_east' THEN 'East' ELSE 'South' END AS region,
       coalesce(left(s.entry, 2), k.state) AS state, k.product_name, CAST(round(k.sales, 2) AS DECIMAL(18,2)) AS sales,
       k.quantity, coalesce(k.discount, 0) AS discount, CAST(round(k.profit, 2) AS DECIMAL(18,2)) AS profit, k.order_date, k.ship_date,
       coalesce(c.claims, 0) AS claims, CASE WHEN c.with_reason THEN 'Yes' ELSE 'No' END AS returned
FROM kept k
LEFT JOIN codes s ON lower(trim(k.state)) = lower(substr(s.entry, 4))
LEFT JOIN claimed c ON k.order_id = c.order_id AND k.product_id = c.product_id
