-- uses: gold_profit_agg
SELECT
    *,
    (gold_profit - bronze_profit)::DECIMAL(30, 2) AS overcount
FROM (
    SELECT
        b.year, bronze_lines, lines_without_profit,
        (
            SELECT count(*) FROM lines_per_customer_version WHERE year(order_date) IS NOT DISTINCT FROM b.year
        ) AS silver_rows,
        bronze_profit,
        (
            SELECT coalesce(sum(total_profit), 0)::DECIMAL(30, 2)
            FROM gold_profit_agg g
            WHERE g.year IS NOT DISTINCT FROM b.year
        ) AS gold_profit
    FROM (
        SELECT
            year(order_date)::INT AS year,
            count(*) AS bronze_lines,
            count(*) - count(profit) AS lines_without_profit,
            coalesce(sum(profit), 0)::DECIMAL(30, 2) AS bronze_profit
        FROM type_order_lines
        GROUP BY ALL
    ) b
)
