-- uses: categorized_lines
WITH history AS (
    SELECT product_category, date_diff('month', DATE '2022-01-01', order_date) AS t, sum(profit) AS profit
    FROM categorized_lines
    WHERE year(order_date) BETWEEN 2022 AND 2024
    GROUP BY ALL
), centred AS (
    SELECT
        product_category, t, t % 12 AS season, coalesce(profit, 0) AS profit,
        (t - avg(t) OVER (PARTITION BY product_category, t % 12))::INT AS offset_t
    FROM (SELECT DISTINCT product_category, unnest(range(36)) AS t FROM history)
    LEFT JOIN history USING (product_category, t)
), slopes AS (
    SELECT product_category, sum(offset_t * profit) / sum(offset_t * offset_t) AS monthly_trend
    FROM centred
    GROUP BY ALL
)
SELECT
    product_category,
    make_date(2025, season + 1, 1) AS month,
    sum(profit) / count(*) + monthly_trend * (36 + season - avg(t)) AS forecast_profit,
    monthly_trend
FROM centred
JOIN slopes USING (product_category)
GROUP BY product_category, season, monthly_trend
