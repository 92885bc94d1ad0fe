SELECT
    make_timestamp(epoch_us(landed_at)) AS landed_at, product_id, category, sub_category, product_name, state,
    price_per_product,
    count(*) OVER delivery AS copies,
    count(DISTINCT (category, sub_category, product_name, state, price_per_product)) OVER delivery AS variants
FROM raw_products p
WINDOW delivery AS (PARTITION BY p.landed_at, product_id)
QUALIFY row_number() OVER (
    delivery ORDER BY category NULLS FIRST, sub_category NULLS FIRST, product_name NULLS FIRST, state NULLS FIRST,
        price_per_product NULLS FIRST
) = 1
