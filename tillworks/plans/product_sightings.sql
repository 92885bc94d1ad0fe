SELECT * FROM (
    SELECT
        product_id, nullif(category, '') AS category, sub_category, product_name, state,
        try_cast(price_per_product::DOUBLE::VARCHAR AS DECIMAL(10, 2)) AS price_per_product,
        make_timestamp(epoch_us(landed_at)) AS landed_at
    FROM raw_products
)
QUALIFY row_number() OVER (
    PARTITION BY product_id, landed_at
    ORDER BY category NULLS FIRST, sub_category NULLS FIRST, product_name NULLS FIRST, state NULLS FIRST,
        price_per_product NULLS FIRST
) = 1
