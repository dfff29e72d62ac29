WITH s AS (
  SELECT state FROM orders_central UNION ALL SELECT state FROM orders_west
  UNION ALL SELECT state FROM orders_east UNION ALL SELECT state FROM orders_south
)
SELECT state, count(*) AS rows,
       coalesce(state IN ('California', 'New York'), false) AS mapped_table,
       coalesce(state IN ('California', 'New York', 'Texas', 'Florida', 'Illinois', 'Pennsylvania', 'Ohio',
                          'Georgia', 'North Carolina'), false) AS mapped_file
FROM s GROUP BY state
