-- uses: type_order_lines, customer_history_null_safe
SELECT
    o.row_id, o.order_id, o.customer_id, o.order_date, o.profit, c.valid_from,
    coalesce(c.customer_name, 'unknown') AS customer_name,
    coalesce(c.country, 'unknown') AS customer_country,
    coalesce(c.segment, 'unknown') AS segment,
    coalesce(c.region, 'unknown') AS region
FROM type_order_lines o
LEFT JOIN customer_history_null_safe c
    ON o.customer_id = c.customer_id AND c.valid_from <= o.order_date AND o.order_date < c.valid_to
