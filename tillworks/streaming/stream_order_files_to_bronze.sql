-- uses: order_fields
SELECT
    max(text) FILTER (name = 'customer_id') AS customer_id,
    max(try_cast(text AS DOUBLE)) FILTER (name = 'discount') AS discount,
    max(text) FILTER (name = 'order_date') AS order_date,
    max(text) FILTER (name = 'order_id') AS order_id,
    max(try_cast(text AS DOUBLE)) FILTER (name = 'price') AS price,
    max(text) FILTER (name = 'product_id') AS product_id,
    max(try_cast(text AS DOUBLE)) FILTER (name = 'profit') AS profit,
    max(try_cast(regexp_extract(text, '^[+-]?\d+$') AS BIGINT)) FILTER (name = 'quantity') AS quantity,
    max(try_cast(regexp_extract(text, '^[+-]?\d+$') AS BIGINT)) FILTER (name = 'row_id') AS row_id,
    max(text) FILTER (name = 'ship_date') AS ship_date,
    max(text) FILTER (name = 'ship_mode') AS ship_mode,
    file_id, landed_at
FROM order_fields
GROUP BY file_id, landed_at, position
