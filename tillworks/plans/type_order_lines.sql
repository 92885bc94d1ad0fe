SELECT
    customer_id, discount,
    CASE WHEN regexp_full_match(order_date, '\d\d?/\d\d?/\d{4}') AND order_date NOT LIKE '%/0000'
        THEN try_strptime(order_date, '%d/%m/%Y')::DATE END AS order_date,
    order_id, price, product_id,
    -- Going through text rounds the number as it is written, not its binary value.
    try_cast(profit::VARCHAR AS DECIMAL(20, 2)) AS profit,
    quantity, row_id,
    CASE WHEN regexp_full_match(ship_date, '\d\d?/\d\d?/\d{4}') AND ship_date NOT LIKE '%/0000'
        THEN try_strptime(ship_date, '%d/%m/%Y')::DATE END AS ship_date,
    ship_mode,
    make_timestamp(epoch_us(landed_at)) AS landed_at
FROM raw_orders
