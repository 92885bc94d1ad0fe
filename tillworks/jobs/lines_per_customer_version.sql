-- uses: categorized_lines, silver_customers_merge
SELECT
    o.* EXCLUDE (landed_at),
    coalesce(c.customer_name, 'unknown') AS customer_name,
    coalesce(c.country, 'unknown') AS customer_country
FROM categorized_lines o
LEFT JOIN silver_customers_merge c ON o.customer_id = c.customer_id
