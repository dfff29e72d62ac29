WITH n AS (
  SELECT product_id, lower(trim(regexp_replace(name, '\s+', ' ', 'g'))) AS name FROM (
    SELECT product_id, product AS name FROM orders_central
    UNION ALL SELECT product_id, product_name FROM orders_west
    UNION ALL SELECT product_id, product_name FROM orders_east
    UNION ALL SELECT product_id, product_name FROM orders_south) raw
)
SELECT product_id, list_sort(list_distinct(list(name))) AS names, count(*) AS lines
FROM n GROUP BY 1 HAVING count(DISTINCT name) >= 2
