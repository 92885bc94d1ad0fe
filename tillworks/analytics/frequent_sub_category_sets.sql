-- uses: silver_products_upsert
WITH RECURSIVE members AS (
    SELECT DISTINCT order_id, sub_category
    FROM raw_orders JOIN silver_products_upsert USING (product_id)
    WHERE order_id IS NOT NULL AND sub_category IS NOT NULL
), subsets AS (
    SELECT DISTINCT order_id, []::VARCHAR[] AS items FROM members
    UNION ALL
    SELECT order_id, list_append(items, sub_category)
    FROM subsets JOIN members USING (order_id)
    WHERE len(items) = 0 OR items[-1] < sub_category
    QUALIFY 200 * count(*) OVER (PARTITION BY items, sub_category) >= (SELECT count(DISTINCT order_id) FROM members)
)
SELECT array_to_string(items, '|') AS sub_categories, len(items)::INT AS set_size, count(*) AS order_count
FROM subsets
WHERE len(items) > 0
GROUP BY items
