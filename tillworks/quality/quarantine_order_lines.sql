-- uses: clean_customer_records
WITH dates AS (
    SELECT text, try_strptime(text, '%d/%m/%Y') AS day
    FROM (SELECT order_date AS text FROM raw_orders UNION SELECT ship_date FROM raw_orders)
    WHERE regexp_full_match(text, '\d\d?/\d\d?/\d{4}') AND text NOT LIKE '%/0000'
)
SELECT * FROM (
    SELECT
        o.* REPLACE (make_timestamp(epoch_us(landed_at)) AS landed_at),
        concat_ws(
            ',',
            CASE WHEN ordered.day IS NULL THEN 'bad_order_date' END,
            CASE WHEN shipped.day IS NULL THEN 'bad_ship_date' END,
            CASE WHEN try_cast(profit::VARCHAR AS DECIMAL(20, 2)) IS NULL THEN 'bad_profit' END,
            CASE WHEN shipped.day < ordered.day THEN 'shipped_before_ordered' END,
            CASE WHEN (product_id IN (SELECT product_id FROM raw_products)) IS NOT TRUE THEN 'unknown_product' END,
            CASE WHEN (customer_id IN (SELECT customer_id FROM clean_customer_records)) IS NOT TRUE
                THEN 'unknown_customer' END
        ) AS reasons
    FROM raw_orders o
    LEFT JOIN dates ordered ON order_date = ordered.text
    LEFT JOIN dates shipped ON ship_date = shipped.text
)
WHERE reasons <> ''
