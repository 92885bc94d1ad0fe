-- uses: ingest_orders_json
SELECT *, TIMESTAMP '2025-03-02' AS landed_at FROM ingest_orders_json
