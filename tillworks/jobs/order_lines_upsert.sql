-- uses: type_order_lines
SELECT *, min(landed_at) OVER line AS first_landed_at, count(*) OVER line AS deliveries
FROM type_order_lines
WHERE row_id IS NOT NULL
WINDOW line AS (PARTITION BY row_id)
QUALIFY row_number() OVER (
    line ORDER BY landed_at DESC, customer_id NULLS FIRST, discount NULLS FIRST, order_date NULLS FIRST,
        order_id NULLS FIRST, price NULLS FIRST, product_id NULLS FIRST, profit NULLS FIRST, quantity NULLS FIRST,
        ship_date NULLS FIRST, ship_mode NULLS FIRST
) = 1
