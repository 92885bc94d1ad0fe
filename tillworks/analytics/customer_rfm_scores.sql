-- uses: type_order_lines
SELECT
    *,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS recency_score,
    (1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // count(*) OVER ())::INT AS frequency_score,
    (1 + 5 * (rank() OVER (ORDER BY total_profit) - 1) // count(*) OVER ())::INT AS profit_score
FROM (
    SELECT
        customer_id,
        (DATE '2025-01-01' - max(order_date))::INT AS recency_days,
        count(DISTINCT order_id) AS order_count,
        coalesce(sum(profit), 0)::DECIMAL(30, 2) AS total_profit
    FROM type_order_lines
    WHERE customer_id IS NOT NULL AND order_date < DATE '2025-01-01'
    GROUP BY ALL
)
