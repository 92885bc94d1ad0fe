-- uses: ingest_products_csv, ingest_customers_sheet, ingest_orders_json
SELECT
    'products' AS table_name,
    true AS succeeded,
    count(*) AS row_count,
    count(*) - count(product_id) AS rows_without_id,
    count(DISTINCT product_id) AS distinct_ids
FROM ingest_products_csv
UNION ALL
SELECT 'customers', true, count(*), count(*) - count(customer_id), count(DISTINCT customer_id)
FROM ingest_customers_sheet
UNION ALL
SELECT 'orders', true, count(*), count(*) - count(row_id), count(DISTINCT row_id)
FROM ingest_orders_json
