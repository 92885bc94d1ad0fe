-- uses: basket_contents
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_both
FROM basket_contents a
JOIN basket_contents b USING (order_id)
WHERE a.product_id <> b.product_id
GROUP BY ALL
