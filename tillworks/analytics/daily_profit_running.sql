-- uses: categorized_lines
SELECT
    *,
    sum(day_profit) OVER this_year::DECIMAL(30, 2) AS year_to_date,
    sum(day_profit) OVER four_weeks::DECIMAL(30, 2) AS trailing_28_days
FROM (
    SELECT product_category, order_date, coalesce(sum(profit), 0)::DECIMAL(30, 2) AS day_profit
    FROM categorized_lines
    WHERE order_date IS NOT NULL
    GROUP BY ALL
)
WINDOW
    this_year AS (PARTITION BY product_category, year(order_date) ORDER BY order_date),
    four_weeks AS (PARTITION BY product_category ORDER BY order_date RANGE INTERVAL 27 DAYS PRECEDING)
