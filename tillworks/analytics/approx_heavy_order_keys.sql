SELECT dimension, id, count(*) AS estimated_lines, (SELECT count(*) FROM raw_orders) AS total_lines
FROM (
    SELECT 'customer' AS dimension, customer_id AS id FROM raw_orders
    UNION ALL
    SELECT 'product', product_id FROM raw_orders
)
WHERE id IS NOT NULL
GROUP BY dimension, id
HAVING 200 * count(*) >= (SELECT count(*) FROM raw_orders)
