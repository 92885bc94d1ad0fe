-- uses: silver_products_upsert, silver_customers_merge
SELECT
    'products' AS table_name,
    last_updated_timestamp AS load_time,
    count(*) AS row_count,
    count(*) - count(product_id) AS null_id_rows,
    0::BIGINT AS closed_rows
FROM silver_products_upsert
GROUP BY 2
UNION ALL
SELECT 'customers', valid_from, count(*), count(*) - count(customer_id), count(*) FILTER (is_current = 0)
FROM silver_customers_merge
GROUP BY 2
