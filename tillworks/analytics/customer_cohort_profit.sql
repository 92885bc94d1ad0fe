-- uses: type_order_lines
WITH cohorts AS (
    SELECT *, count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM (
        SELECT customer_id, date_trunc('month', min(order_date))::DATE AS cohort_month
        FROM type_order_lines
        WHERE customer_id IS NOT NULL
        GROUP BY ALL
    )
)
SELECT
    cohort_month,
    date_diff('month', cohort_month, order_date)::INT AS months_since,
    count(DISTINCT customer_id) AS active_customers,
    cohort_size,
    coalesce(sum(profit), 0)::DECIMAL(30, 2) AS total_profit
FROM type_order_lines
JOIN cohorts USING (customer_id)
WHERE order_date IS NOT NULL
GROUP BY ALL
