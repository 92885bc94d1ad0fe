-- uses: orders_with_current_attributes
SELECT
    year(order_date)::INT AS year, product_category, product_sub_category, customer_name,
    try_cast(sum(profit) AS DECIMAL(20, 2)) AS total_profit,
    count(*) AS line_count
FROM orders_with_current_attributes
GROUP BY ALL
