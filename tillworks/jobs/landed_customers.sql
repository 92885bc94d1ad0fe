-- uses: ingest_customers_sheet
SELECT *, TIMESTAMP '2025-03-02' AS landed_at FROM ingest_customers_sheet
