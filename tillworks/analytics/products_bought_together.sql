-- uses: shared_orders
SELECT
    product_a, product_b, orders_both, orders_a, orders_b,
    orders_both * (SELECT count(DISTINCT order_id) FROM basket_contents) / (orders_a * orders_b) AS lift
FROM shared_orders
JOIN (SELECT product_id AS product_a, count(*) AS orders_a FROM basket_contents GROUP BY ALL) USING (product_a)
JOIN (SELECT product_id AS product_b, count(*) AS orders_b FROM basket_contents GROUP BY ALL) USING (product_b)
WHERE product_a < product_b AND orders_both >= 3
