-- uses: product_sightings
SELECT * EXCLUDE (landed_at), landed_at AS last_updated_timestamp
FROM product_sightings
QUALIFY product_id IS NULL OR landed_at = max(landed_at) OVER (PARTITION BY product_id)
