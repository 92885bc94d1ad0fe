-- uses: lines_per_customer_version, type_order_lines
WITH due AS (
    SELECT customer_id FROM raw_customers
    WHERE customer_id IS NOT NULL AND make_timestamp(epoch_us(landed_at)) < TIMESTAMP '2023-07-01'
    EXCEPT
    SELECT customer_id FROM type_order_lines WHERE order_date IS NULL OR order_date >= DATE '2023-07-01'
)
SELECT
    year(order_date)::INT AS year, product_category, product_sub_category,
    if(due.customer_id IS NULL, customer_name, 'erased') AS customer_name,
    try_cast(sum(profit) AS DECIMAL(20, 2)) AS total_profit
FROM lines_per_customer_version lines
LEFT JOIN due ON lines.customer_id = due.customer_id
GROUP BY 1, 2, 3, 4
