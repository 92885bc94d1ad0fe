-- uses: customer_sightings
SELECT a.customer_id, a.landed_at AS earlier, b.landed_at AS later
FROM customer_sightings a
JOIN customer_sightings b ON a.customer_id = b.customer_id AND a.landed_at < b.landed_at
WHERE false IN (
    a.customer_name = b.customer_name, a.email = b.email, a.phone = b.phone, a.address = b.address,
    a.segment = b.segment, a.country = b.country, a.city = b.city, a.state = b.state,
    a.postal_code = b.postal_code, a.region = b.region
)
