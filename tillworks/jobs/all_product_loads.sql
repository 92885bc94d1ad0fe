-- uses: landed_products
SELECT * REPLACE (make_timestamp(epoch_us(landed_at)) AS landed_at) FROM raw_products
UNION ALL
SELECT * FROM landed_products
