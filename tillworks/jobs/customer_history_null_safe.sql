-- uses: customer_sightings
SELECT
    * EXCLUDE (landed_at, details),
    landed_at AS valid_from,
    coalesce(lead(landed_at) OVER versions, TIMESTAMP '2099-12-31 23:59:59') AS valid_to,
    (lead(landed_at) OVER versions IS NULL)::INT AS is_current
FROM (
    SELECT *, (customer_name, email, phone, address, segment, country, city, state, postal_code, region) AS details
    FROM customer_sightings
    QUALIFY details IS DISTINCT FROM lag(details) OVER (PARTITION BY customer_id ORDER BY landed_at)
)
WINDOW versions AS (PARTITION BY customer_id ORDER BY landed_at)
