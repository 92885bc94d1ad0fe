-- uses: orders_with_customer_as_of, current_customers
SELECT
    year(order_date)::INT AS year,
    o.segment AS segment_then,
    coalesce(c.segment, 'unknown') AS segment_now,
    count(*) AS line_count,
    count(DISTINCT customer_id) AS customers,
    coalesce(sum(profit), 0)::DECIMAL(30, 2) AS total_profit
FROM orders_with_customer_as_of o
LEFT JOIN current_customers c USING (customer_id)
GROUP BY ALL
