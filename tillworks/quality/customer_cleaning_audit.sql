-- uses: clean_customer_records
WITH delivered AS (
    SELECT
        make_timestamp(epoch_us(landed_at)) AS landed_at,
        count(*) AS rows_in,
        count(*) - count(customer_name) AS dropped_null,
        count(*) FILTER (NOT kept) AS dropped_nan,
        count(*) FILTER (
            kept AND NOT regexp_full_match(customer_name, '([A-Za-z][A-Za-z'']*( [A-Z''][A-Za-z'']*)*)?')
        ) AS names_changed,
        count(*) FILTER (kept AND contains(email, chr(10))) AS emails_changed,
        count(*) FILTER (kept AND contains(address, chr(10))) AS addresses_changed,
        count(*) FILTER (kept AND regexp_matches(phone, '(\d\D*){11}')) AS phones_extended
    FROM (SELECT *, NOT regexp_full_match(regexp_replace(customer_name, '[^A-Za-z'']', '', 'g'), '''*NaN')
            OR regexp_matches(customer_name, 'a[^N]*[[:space:]][^N]*N') AS kept FROM raw_customers)
    GROUP BY ALL
)
SELECT
    landed_at, rows_in, dropped_null, dropped_nan,
    count(customer_name) AS rows_out,
    names_changed, emails_changed, addresses_changed,
    count(*) FILTER (customer_name = '') AS names_empty,
    count(*) FILTER (phone = 'Invalid phone') AS phones_invalid,
    phones_extended
FROM delivered
LEFT JOIN clean_customer_records USING (landed_at)
GROUP BY ALL
