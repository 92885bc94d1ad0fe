-- uses: type_order_lines, silver_products_upsert
SELECT
    o.*,
    coalesce(p.category, 'unknown') AS product_category,
    coalesce(p.sub_category, 'unknown') AS product_sub_category
FROM type_order_lines o
LEFT JOIN silver_products_upsert p ON o.product_id = p.product_id
