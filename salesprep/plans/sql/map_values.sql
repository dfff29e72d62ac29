SELECT row_id,
       CASE state WHEN 'California' THEN 'CA' WHEN 'New York' THEN 'NY' WHEN 'Texas' THEN 'TX'
            WHEN 'Florida' THEN 'FL' WHEN 'Illinois' THEN 'IL' WHEN 'Pennsylvania' THEN 'PA'
            WHEN 'Ohio' THEN 'OH' WHEN 'Georgia' THEN 'GA' WHEN 'North Carolina' THEN 'NC'
            ELSE state END AS state
FROM orders_central
