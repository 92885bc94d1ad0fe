-- uses: type_order_lines
SELECT
    order_month,
    len(delays) AS line_count,
    list_avg(delays) AS mean_days,
    delays[(line_count + 1) // 2] AS median_days,
    delays[(95 * line_count + 99) // 100] AS p95_days,
    delays[-1] AS max_days
FROM (
    SELECT
        date_trunc('month', order_date)::DATE AS order_month,
        list_sort(list((landed_at::DATE - order_date)::INT)) AS delays
    FROM type_order_lines
    WHERE landed_at::DATE >= order_date
    GROUP BY ALL
)
