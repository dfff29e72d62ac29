WITH q AS (SELECT * FROM quota_long WHERE year BETWEEN 2015 AND 2018)
SELECT t.region, t.year_of_sale AS year, 'no_quota' AS side, t.total_sales FROM annual_totals t
WHERE NOT EXISTS (SELECT 1 FROM q WHERE q.region = t.region AND q.year = t.year_of_sale)
UNION ALL
SELECT q.region, q.year, 'no_sales', CAST(NULL AS DOUBLE) FROM q
WHERE NOT EXISTS (SELECT 1 FROM annual_totals t WHERE q.region = t.region AND q.year = t.year_of_sale)
UNION ALL
SELECT t.region, t.year_of_sale, 'null_quota', t.total_sales FROM annual_totals t
JOIN q ON q.region = t.region AND q.year = t.year_of_sale WHERE q.quota IS NULL
