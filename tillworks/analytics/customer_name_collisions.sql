-- uses: current_customers, type_order_lines
SELECT
    customer_id, customer_name,
    count(*) OVER same_name AS namesakes,
    coalesce(sum(profit), 0)::DECIMAL(30, 2) AS own_profit,
    coalesce(sum(sum(profit)) OVER same_name, 0)::DECIMAL(30, 2) AS name_profit
FROM current_customers
LEFT JOIN type_order_lines USING (customer_id)
GROUP BY customer_id, customer_name
WINDOW same_name AS (PARTITION BY customer_name)
QUALIFY namesakes > 1
