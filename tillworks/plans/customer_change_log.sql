-- uses: customer_history_null_safe
WITH cells AS (
    FROM (SELECT * REPLACE (postal_code::VARCHAR AS postal_code) FROM customer_history_null_safe)
    UNPIVOT INCLUDE NULLS (
        value FOR attribute
        IN (customer_name, email, phone, address, segment, country, city, state, postal_code, region)
    )
)
SELECT b.customer_id, b.valid_from AS changed_at, b.attribute, a.value AS old_value, b.value AS new_value
FROM cells a
JOIN cells b ON a.customer_id = b.customer_id AND a.attribute = b.attribute AND a.valid_to = b.valid_from
WHERE a.value IS DISTINCT FROM b.value
