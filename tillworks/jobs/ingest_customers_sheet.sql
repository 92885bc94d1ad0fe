-- uses: csv_records
SELECT
    fields[1] AS customer_id, fields[2] AS customer_name, fields[3] AS email, fields[4] AS phone, fields[5] AS address,
    fields[6] AS segment, fields[7] AS country, fields[8] AS city, fields[9] AS state,
    try_cast(regexp_extract(fields[10], '^[+-]?\d+$') AS INT) AS postal_code,
    fields[11] AS region
FROM csv_records
WHERE folder = 'customers'
