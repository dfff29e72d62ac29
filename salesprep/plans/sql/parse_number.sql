SELECT row_id, raw_sales AS sales_text, sales AS table_rule,
       CASE WHEN regexp_full_match(trim(raw_sales), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN TRY_CAST(trim(raw_sales) AS DOUBLE) END AS file_rule
FROM central_clean
