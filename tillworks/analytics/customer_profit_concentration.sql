-- uses: type_order_lines
SELECT
    *,
    row_number() OVER best_first AS position,
    sum(total_profit) OVER best_first::DECIMAL(30, 2) AS cumulative_profit,
    cumulative_profit / nullif(sum(total_profit) OVER (), 0) AS cumulative_share
FROM (
    SELECT customer_id, coalesce(sum(profit), 0)::DECIMAL(30, 2) AS total_profit
    FROM type_order_lines
    WHERE customer_id IS NOT NULL
    GROUP BY ALL
)
WINDOW best_first AS (ORDER BY total_profit DESC, customer_id)
