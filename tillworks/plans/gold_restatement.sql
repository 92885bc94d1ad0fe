-- uses: gold_profit_counted_once
WITH former_products AS (
    SELECT * FROM product_sightings
    WHERE epoch_us(landed_at) < (SELECT max(epoch_us(landed_at)) FROM raw_products)
    QUALIFY landed_at = max(landed_at) OVER (PARTITION BY product_id)
), former_customers AS (
    SELECT * FROM customer_sightings
    WHERE epoch_us(landed_at) < (SELECT max(epoch_us(landed_at)) FROM raw_customers)
    QUALIFY landed_at = max(landed_at) OVER (PARTITION BY customer_id)
), states AS (
    SELECT
        year(order_date)::INT AS year,
        coalesce(p.category, 'unknown') AS product_category,
        coalesce(p.sub_category, 'unknown') AS product_sub_category,
        coalesce(c.customer_name, 'unknown') AS customer_name,
        try_cast(sum(profit) AS DECIMAL(20, 2)) AS total_profit,
        count(*) AS line_count,
        false AS is_after
    FROM type_order_lines
    LEFT JOIN former_products p USING (product_id)
    LEFT JOIN former_customers c USING (customer_id)
    GROUP BY ALL
    UNION ALL
    SELECT *, true FROM gold_profit_counted_once
)
SELECT
    year, product_category, product_sub_category, customer_name,
    coalesce(max(line_count) FILTER (NOT is_after), 0) AS lines_before,
    coalesce(max(line_count) FILTER (is_after), 0) AS lines_after,
    coalesce(max(total_profit) FILTER (NOT is_after), 0) AS profit_before,
    coalesce(max(total_profit) FILTER (is_after), 0) AS profit_after
FROM states
GROUP BY ALL
HAVING lines_before <> lines_after OR profit_before <> profit_after
