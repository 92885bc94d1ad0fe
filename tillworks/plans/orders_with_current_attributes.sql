-- uses: categorized_lines, current_customers
SELECT o.*, coalesce(c.customer_name, 'unknown') AS customer_name, coalesce(c.country, 'unknown') AS customer_country
FROM categorized_lines o
LEFT JOIN current_customers c ON o.customer_id = c.customer_id
