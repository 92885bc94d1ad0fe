-- uses: clean_customer_records
SELECT * FROM clean_customer_records
WHERE customer_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY customer_id, landed_at
    ORDER BY customer_name, email NULLS FIRST, phone, address NULLS FIRST, segment NULLS FIRST, country NULLS FIRST,
        city NULLS FIRST, state NULLS FIRST, postal_code NULLS FIRST, region NULLS FIRST
) = 1
