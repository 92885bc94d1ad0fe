-- uses: ingest_products_csv
SELECT *, TIMESTAMP '2025-03-02' AS landed_at FROM ingest_products_csv
