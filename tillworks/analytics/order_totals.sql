-- uses: type_order_lines
SELECT
    order_id,
    min(o.order_date) AS order_date,
    max(ship_date) AS last_ship_date,
    count(*) AS line_count,
    count(DISTINCT product_id) AS products,
    coalesce(sum(try_cast(price::VARCHAR AS DECIMAL(20, 2))), 0)::DECIMAL(30, 2) AS revenue,
    coalesce(sum(profit), 0)::DECIMAL(30, 2) AS total_profit,
    count(DISTINCT customer_id) > 1 OR count(DISTINCT o.order_date) > 1 AS conflicting
FROM type_order_lines o
WHERE order_id IS NOT NULL
GROUP BY order_id
