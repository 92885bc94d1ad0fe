-- uses: type_order_lines
SELECT
    week_start,
    count(*) FILTER (NOT is_late) AS on_time_lines,
    coalesce(sum(profit) FILTER (NOT is_late), 0)::DECIMAL(30, 2) AS on_time_profit,
    count(*) FILTER (is_late) AS late_lines,
    coalesce(sum(profit) FILTER (is_late), 0)::DECIMAL(30, 2) AS late_profit
FROM (
    SELECT profit, date_trunc('week', order_date)::DATE AS week_start, landed_at >= week_start + 21 AS is_late
    FROM type_order_lines
    WHERE order_date IS NOT NULL
)
GROUP BY ALL
