-- uses: customer_history_null_safe
WITH held AS (
    SELECT DISTINCT epoch_us(landed_at) AS load_time FROM raw_customers ORDER BY 1 DESC LIMIT 1 OFFSET 1
), openings AS (
    SELECT *, (customer_name, email, phone, address, segment, country, city, state, postal_code, region) AS details
    FROM customer_sightings
    WHERE epoch_us(landed_at) NOT IN (FROM held)
    QUALIFY details IS DISTINCT FROM lag(details) OVER (PARTITION BY customer_id ORDER BY landed_at)
), former AS (
    SELECT
        customer_id,
        landed_at AS valid_from,
        lead(landed_at, 1, TIMESTAMP '2099-12-31 23:59:59') OVER versions AS valid_to
    FROM openings
    WINDOW versions AS (PARTITION BY customer_id ORDER BY landed_at)
)
SELECT
    customer_id, valid_from,
    CASE WHEN a.valid_to IS NULL THEN 'added' WHEN b.valid_to IS NULL THEN 'removed' ELSE 'end_moved' END AS repair,
    a.valid_to AS old_valid_to,
    b.valid_to AS new_valid_to
FROM former a
FULL JOIN customer_history_null_safe b USING (customer_id, valid_from)
WHERE a.valid_to IS DISTINCT FROM b.valid_to
