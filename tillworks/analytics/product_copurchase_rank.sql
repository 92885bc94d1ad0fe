-- uses: shared_orders
WITH RECURSIVE shares AS (
    SELECT product_a, product_b, orders_both / sum(orders_both) OVER (PARTITION BY product_a) AS share
    FROM shared_orders
), ranks AS (
    SELECT 0 AS iteration, product_a AS product_id, count(*) AS partners, 1::DOUBLE AS score
    FROM shares
    GROUP BY product_a
    UNION ALL
    SELECT iteration + 1, product_b, count(*), 0.15 + 0.85 * sum(score * share)
    FROM ranks JOIN shares ON product_id = product_a
    WHERE iteration < 10
    GROUP BY iteration, product_b
)
SELECT product_id, partners, score FROM ranks WHERE iteration = 10
