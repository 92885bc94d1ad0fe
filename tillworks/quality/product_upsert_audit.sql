-- uses: product_sightings
WITH compared AS (
    SELECT
        n.landed_at,
        count(*) AS kept,
        count(*) - count(o.product_id) AS inserted,
        count(o.product_id) FILTER (
            (o.category, o.sub_category, o.product_name, o.state, o.price_per_product)
            IS DISTINCT FROM (n.category, n.sub_category, n.product_name, n.state, n.price_per_product)
        ) AS changed,
        count(o.product_id) FILTER (o.category IS DISTINCT FROM n.category) AS moved_category
    FROM product_sightings n
    ASOF LEFT JOIN product_sightings o ON n.product_id = o.product_id AND n.landed_at > o.landed_at
    GROUP BY ALL
)
SELECT
    landed_at, source_rows,
    source_rows - kept AS duplicates_dropped,
    inserted, changed,
    kept - inserted - changed AS unchanged,
    moved_category,
    (sum(inserted) OVER (ORDER BY landed_at) - kept)::BIGINT AS untouched
FROM compared
JOIN (
    SELECT make_timestamp(epoch_us(landed_at)) AS landed_at, count(*) AS source_rows FROM raw_products GROUP BY ALL
) USING (landed_at)
