-- uses: conflicting_sightings
WITH RECURSIVE conflicts AS (
    SELECT customer_id, earlier AS landed_at, min(later) AS first_conflict, max(later) AS last_conflict
    FROM conflicting_sightings
    GROUP BY ALL
), openings AS (
    SELECT customer_id, min(landed_at) AS landed_at FROM customer_sightings GROUP BY customer_id
    UNION ALL
    SELECT customer_id, first_conflict FROM openings JOIN conflicts USING (customer_id, landed_at)
)
SELECT
    s.* EXCLUDE (landed_at),
    landed_at AS valid_from,
    coalesce(last_conflict, TIMESTAMP '2099-12-31 23:59:59') AS valid_to,
    (last_conflict IS NULL)::INT AS is_current
FROM customer_sightings s
JOIN openings USING (customer_id, landed_at)
LEFT JOIN conflicts USING (customer_id, landed_at)
UNION ALL
SELECT *, TIMESTAMP '2099-12-31 23:59:59', 1 FROM clean_customer_records WHERE customer_id IS NULL
