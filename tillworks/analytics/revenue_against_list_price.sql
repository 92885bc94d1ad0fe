-- uses: categorized_lines, product_price_history
SELECT *, revenue / nullif(list_value, 0) AS realization
FROM (
    SELECT
        product_category,
        year(order_date)::INT AS year,
        count(*) AS line_count,
        count(listed + charged) AS priced_lines,
        coalesce(sum(listed) FILTER (charged IS NOT NULL), 0)::DECIMAL(30, 2) AS list_value,
        coalesce(sum(charged) FILTER (listed IS NOT NULL), 0)::DECIMAL(30, 2) AS revenue
    FROM (
        SELECT
            product_category, order_date,
            try_cast(quantity::DECIMAL(20, 0) * price_per_product AS DECIMAL(20, 2)) AS listed,
            try_cast(price::VARCHAR AS DECIMAL(20, 2)) AS charged
        FROM categorized_lines o
        LEFT JOIN product_price_history p
            ON o.product_id = p.product_id AND price_per_product > 0
            AND valid_from <= order_date AND order_date < valid_to
        WHERE order_date IS NOT NULL
    )
    GROUP BY ALL
)
