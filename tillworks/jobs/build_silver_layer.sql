-- uses: lines_per_customer_version
SELECT 'products' AS table_name, category AS partition_value, count(*) AS row_count
FROM silver_products_upsert
GROUP BY 2
UNION ALL
SELECT 'customers', region, count(*) FROM silver_customers_merge GROUP BY 2
UNION ALL
SELECT 'orders_information', order_date::VARCHAR, count(*) FROM lines_per_customer_version GROUP BY 2
