-- uses: silver_products_upsert
SELECT * FROM silver_products_upsert
