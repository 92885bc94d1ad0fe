-- uses: type_order_lines
SELECT
    year, ship_mode,
    len(delays) AS line_count,
    list_avg(delays) AS mean_days,
    delays[(line_count + 1) // 2] AS median_days,
    delays[(95 * line_count + 99) // 100] AS p95_days,
    delays[-1] AS max_days
FROM (
    SELECT year(order_date)::INT AS year, ship_mode, list_sort(list((ship_date - order_date)::INT)) AS delays
    FROM type_order_lines
    WHERE ship_date >= order_date
    GROUP BY ALL
)
