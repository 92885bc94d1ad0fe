-- uses: product_sightings
SELECT
    product_id,
    landed_at AS valid_from,
    coalesce(lead(landed_at) OVER periods, TIMESTAMP '2099-12-31 23:59:59') AS valid_to,
    (lead(landed_at) OVER periods IS NULL)::INT AS is_current,
    price_per_product,
    lag(price_per_product) OVER periods AS previous_price
FROM (
    SELECT * FROM product_sightings
    WHERE product_id IS NOT NULL
    WINDOW loads AS (PARTITION BY product_id ORDER BY landed_at)
    QUALIFY row_number() OVER loads = 1 OR price_per_product IS DISTINCT FROM lag(price_per_product) OVER loads
)
WINDOW periods AS (PARTITION BY product_id ORDER BY landed_at)
