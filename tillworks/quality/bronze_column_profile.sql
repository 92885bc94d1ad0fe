WITH cells AS (
    SELECT 'raw_orders' AS table_name, *
    FROM (SELECT COLUMNS(* EXCLUDE (landed_at))::VARCHAR FROM raw_orders)
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (*))
    UNION ALL
    SELECT 'raw_customers', *
    FROM (SELECT COLUMNS(* EXCLUDE (landed_at))::VARCHAR FROM raw_customers)
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (*))
    UNION ALL
    SELECT 'raw_products', *
    FROM (SELECT COLUMNS(* EXCLUDE (landed_at))::VARCHAR FROM raw_products)
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (*))
)
SELECT
    table_name, column_name,
    count(*) AS row_count,
    count(*) - count(text) AS null_count,
    count(DISTINCT if(is_number AND text = '-0.0', '0.0', text)) AS distinct_count,
    if(is_number, NULL, count(*) FILTER (text = '')) AS empty_count,
    if(is_number, NULL, max(length(text)))::INT AS max_length
FROM (
    SELECT *, column_name IN (
        'discount', 'price', 'profit', 'quantity', 'row_id', 'postal_code', 'price_per_product'
    ) AS is_number
    FROM cells
)
GROUP BY table_name, column_name, is_number
