-- uses: landed_customers
SELECT * REPLACE (make_timestamp(epoch_us(landed_at)) AS landed_at) FROM raw_customers
UNION ALL
SELECT * FROM landed_customers
