-- uses: order_fields
SELECT
    name AS field_name,
    count(DISTINCT label) AS spellings,
    count(DISTINCT file_id) AS files,
    count(text) AS filled,
    CASE
        WHEN filled = 0 THEN 'string'
        WHEN filled = count(try_cast(text AS BIGINT)) FILTER (kind IN ('BIGINT', 'UBIGINT')) THEN 'bigint'
        WHEN filled = count(*) FILTER (kind IN ('BIGINT', 'UBIGINT', 'DOUBLE')) THEN 'double'
        WHEN filled = count(*) FILTER (kind = 'BOOLEAN') THEN 'boolean'
        ELSE 'string'
    END AS inferred_type,
    name IN (
        'customer_id', 'discount', 'order_date', 'order_id', 'price', 'product_id', 'profit', 'quantity', 'row_id',
        'ship_date', 'ship_mode'
    ) AS in_bronze
FROM order_fields
WHERE label IS NOT NULL
GROUP BY name
