-- uses: csv_records
SELECT
    fields[1] AS product_id, fields[2] AS category, fields[3] AS sub_category, fields[4] AS product_name,
    fields[5] AS state,
    nullif(try_cast(fields[6] AS FLOAT), 'NaN') AS price_per_product
FROM csv_records
WHERE folder = 'products'
