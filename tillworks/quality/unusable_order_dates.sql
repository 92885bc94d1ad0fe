WITH readings AS (
    SELECT
        order_date AS text,
        try_cast(profit::VARCHAR AS DECIMAL(20, 2)) AS cents,
        regexp_full_match(text, '\d\d?/\d\d?/\d{4}') AS has_layout,
        if(regexp_full_match(text, '\s*\d\d?/\d\d?/\d{4}\s*'), try_strptime(text, '%d/%m/%Y'), NULL) AS day_first,
        if(regexp_full_match(text, '\d{4}-\d\d?-\d\d?'), try_strptime(text, '%Y-%m-%d'), NULL) AS year_first,
        if(
            regexp_full_match(text, '\d\d?/\d\d?/\d\d'), try_strptime(text[:-3] || '20' || text[-2:], '%d/%m/%Y'), NULL
        ) AS short_year,
        if(has_layout, try_strptime(text, '%m/%d/%Y'), NULL) AS month_first,
        nullif(year(coalesce(day_first, year_first, short_year, month_first)), 0)::INT AS probable_year
    FROM raw_orders
)
SELECT
    CASE
        WHEN text IS NULL OR regexp_full_match(text, ' *') THEN 'missing'
        WHEN probable_year IS NULL THEN 'not_a_date'
        WHEN day_first IS NOT NULL THEN 'stray_white_space'
        WHEN year_first IS NOT NULL THEN 'year_first'
        WHEN short_year IS NOT NULL THEN 'two_digit_year'
        ELSE 'month_first'
    END AS cause,
    probable_year,
    count(*) AS line_count,
    coalesce(sum(cents), 0)::DECIMAL(30, 2) AS total_profit,
    min(text) AS example
FROM readings
WHERE (has_layout AND year(day_first) > 0) IS NOT TRUE
GROUP BY ALL
