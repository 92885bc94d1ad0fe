-- uses: type_order_lines, clean_customer_records
WITH used AS (
    SELECT 'product' AS dimension, product_id AS id, profit FROM type_order_lines
    UNION ALL
    SELECT 'customer', customer_id, profit FROM type_order_lines
), known AS (
    SELECT 'product' AS dimension, product_id AS id FROM raw_products
    UNION
    SELECT 'customer', customer_id FROM clean_customer_records
), orphans AS (
    SELECT dimension, id, count(*) AS line_count, coalesce(sum(profit), 0)::DECIMAL(30, 2) AS total_profit
    FROM used ANTI JOIN known USING (dimension, id)
    GROUP BY ALL
)
SELECT
    dimension, id,
    CASE
        WHEN id IS NULL THEN 'null_id'
        WHEN dimension = 'customer' AND id IN (SELECT customer_id FROM raw_customers) THEN 'dropped_by_cleaning'
        WHEN dimension || lower(trim(id, ' ')) IN (SELECT k.dimension || lower(trim(k.id, ' ')) FROM known k)
            THEN 'case_or_blanks'
        ELSE 'never_delivered'
    END AS cause,
    line_count, total_profit
FROM orphans
