-- uses: silver_customers_merge
SELECT
    a.customer_id,
    a.valid_from AS earlier_from,
    b.valid_from AS later_from,
    least(a.valid_to, b.valid_to) AS overlap_to,
    a.is_current = 1 OR b.is_current = 1 AS with_current
FROM silver_customers_merge a
JOIN silver_customers_merge b ON a.customer_id = b.customer_id
WHERE a.valid_from < b.valid_from AND b.valid_from < least(a.valid_to, b.valid_to)
