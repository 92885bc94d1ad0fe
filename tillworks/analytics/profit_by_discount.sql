-- uses: categorized_lines
SELECT *, total_profit / nullif(revenue, 0) AS margin
FROM (
    SELECT
        product_category,
        CASE
            WHEN discount = 0 THEN 'none'
            WHEN discount > 0 AND discount <= 0.2 THEN 'low'
            WHEN discount > 0.2 AND discount <= 0.4 THEN 'medium'
            WHEN discount > 0.4 AND discount <= 1 THEN 'high'
            ELSE 'invalid'
        END AS band,
        count(*) AS line_count,
        coalesce(sum(try_cast(price::VARCHAR AS DECIMAL(20, 2))), 0)::DECIMAL(30, 2) AS revenue,
        coalesce(sum(profit), 0)::DECIMAL(30, 2) AS total_profit
    FROM categorized_lines
    GROUP BY ALL
)
