-- uses: current_customers
SELECT
    a.customer_id AS customer_id_a,
    b.customer_id AS customer_id_b,
    postal_code,
    levenshtein(lower(a.customer_name), lower(b.customer_name))::INT AS distance
FROM current_customers a
JOIN current_customers b USING (postal_code)
WHERE a.customer_id < b.customer_id AND a.customer_name <> '' AND b.customer_name <> '' AND distance <= 2
