-- uses: gold_profit_counted_once
SELECT
    report,
    CASE WHEN report <> 'customer' THEN g.year END AS year,
    CASE WHEN report = 'year_category' THEN g.product_category END AS product_category,
    CASE WHEN report LIKE 'customer%' THEN g.customer_name END AS customer_name,
    sum(total_profit)::DECIMAL(30, 2) AS total_profit,
    sum(line_count)::BIGINT AS line_count
FROM (
    SELECT *, unnest(['year', 'year_category', 'customer', 'customer_year']) AS report FROM gold_profit_counted_once
) g
GROUP BY ALL
