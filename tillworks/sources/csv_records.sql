SELECT
    folder,
    [
        nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '')
        FOR field IN regexp_extract_all(record || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
    ] AS fields
FROM (
    SELECT folder, unnest(regexp_extract_all(content, '(?:"[^"]*"|[^"\r\n])+')[2:]) AS record
    FROM (
        SELECT 'products' AS folder, content FROM product_files
        UNION ALL
        SELECT 'customers', content FROM customer_files
    )
)
