-- uses: type_order_lines, silver_products_upsert
SELECT
    product_id, product_name, category,
    sum(profit)::DECIMAL(30, 2) AS total_profit,
    count(*) AS line_count,
    count(*) FILTER (profit < 0) AS loss_lines,
    count(DISTINCT year(order_date)) FILTER (year_profit < 0) AS loss_years
FROM (SELECT *, sum(profit) OVER (PARTITION BY product_id, year(order_date)) AS year_profit FROM type_order_lines)
LEFT JOIN silver_products_upsert USING (product_id)
WHERE product_id IS NOT NULL
GROUP BY ALL
HAVING total_profit < 0
