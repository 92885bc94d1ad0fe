-- uses: categorized_lines
WITH yearly AS (
    SELECT
        product_category, product_sub_category, year(order_date)::INT AS year,
        coalesce(sum(profit), 0)::DECIMAL(30, 2) AS total_profit
    FROM categorized_lines
    WHERE order_date IS NOT NULL
    GROUP BY ALL
)
SELECT
    y.*,
    p.total_profit AS previous_profit,
    (y.total_profit - p.total_profit) / nullif(abs(p.total_profit), 0) AS growth,
    y.total_profit / nullif(sum(y.total_profit) OVER (PARTITION BY y.product_category, y.year), 0) AS category_share
FROM yearly y
LEFT JOIN yearly p
    ON y.product_category = p.product_category AND y.product_sub_category = p.product_sub_category
    AND y.year = p.year + 1
