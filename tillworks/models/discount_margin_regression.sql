-- uses: categorized_lines
SELECT
    product_category, product_sub_category,
    count(*) AS line_count,
    -- Both coefficients as weighted sums of the margins, which loses fewer digits than a difference of means.
    if(min(x) < max(x), sum(margin * (sum_xx - x * sum_x) / (n * sum_xx - sum_x * sum_x)), NULL) AS intercept,
    if(min(x) < max(x), sum(margin * (n * x - sum_x) / (n * sum_xx - sum_x * sum_x)), NULL) AS slope
FROM (
    SELECT
        product_category, product_sub_category, discount AS x, profit / price AS margin,
        count(*) OVER lines AS n, sum(discount) OVER lines AS sum_x, sum(discount * discount) OVER lines AS sum_xx
    FROM categorized_lines
    WHERE profit IS NOT NULL AND isfinite(price) AND price > 0 AND discount BETWEEN 0 AND 1
    WINDOW lines AS (PARTITION BY product_category, product_sub_category)
)
GROUP BY product_category, product_sub_category
