-- uses: orders_with_current_attributes
SELECT
    year, product_category,
    row_number() OVER (PARTITION BY year, product_category ORDER BY total_profit DESC, customer_id)::INT AS position,
    customer_id, customer_name, total_profit
FROM (
    SELECT
        year(order_date)::INT AS year, product_category, customer_id, customer_name,
        coalesce(sum(profit), 0)::DECIMAL(30, 2) AS total_profit
    FROM orders_with_current_attributes
    WHERE order_date IS NOT NULL AND customer_id IS NOT NULL
    GROUP BY ALL
)
QUALIFY position <= 10
