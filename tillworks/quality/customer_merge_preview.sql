-- uses: silver_customers_merge
WITH newest AS (
    SELECT make_timestamp(max(epoch_us(landed_at))) FROM raw_customers
), stored AS (
    SELECT
        customer_id,
        valid_from = max(valid_from) OVER (PARTITION BY customer_id) AS was_current,
        (customer_id, valid_from) IN (
            SELECT (customer_id, earlier) FROM conflicting_sightings WHERE later = (FROM newest)
        ) AS conflicts,
        [customer_name, email, phone, address, segment, country, city, state, postal_code::VARCHAR, region] AS old
    FROM silver_customers_merge
    WHERE customer_id IS NOT NULL AND valid_from < (FROM newest)
), delivered AS (
    SELECT
        customer_id,
        [customer_name, email, phone, address, segment, country, city, state, postal_code::VARCHAR, region] AS new
    FROM customer_sightings
    WHERE landed_at = (FROM newest)
)
SELECT
    customer_id,
    CASE
        WHEN old IS NULL THEN 'insert'
        WHEN new IS NULL THEN 'absent'
        WHEN conflicts THEN 'new_version'
        WHEN old IS DISTINCT FROM new THEN 'missed'
        ELSE 'unchanged'
    END AS action,
    count(*) FILTER (conflicts AND NOT was_current) OVER (PARTITION BY customer_id) AS restamped_versions
FROM stored
FULL JOIN delivered USING (customer_id)
QUALIFY was_current IS NOT FALSE
