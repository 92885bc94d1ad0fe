SELECT * FROM (
    SELECT
        customer_id,
        trim(regexp_replace(ltrim(
            regexp_replace(regexp_replace(customer_name, '[^A-Za-z''[:space:]]', '', 'g'), '[[:space:]]+', ' ', 'g'),
            ' '''), ' ([a-z])', '\1', 'g')) AS customer_name,
        replace(email, chr(10), '') AS email,
        CASE
            WHEN length(digits) = 10 THEN digits[1:3] || '-' || digits[4:6] || '-' || digits[7:10]
            WHEN length(digits) > 10
                THEN digits[1:3] || '-' || digits[4:6] || '-' || digits[7:10] || 'x' || digits[11:30]
            ELSE 'Invalid phone'
        END AS phone,
        regexp_replace(address, '\n+', ' ', 'g') AS address,
        segment, country, city, state, postal_code,
        nullif(region, '') AS region,
        make_timestamp(epoch_us(landed_at)) AS landed_at
    FROM (SELECT *, regexp_replace(phone, '[^0-9]', '', 'g') AS digits FROM raw_customers)
)
WHERE customer_name <> 'NaN'
