-- uses: clean_customer_records
WITH RECURSIVE contacts AS (
    SELECT customer_id, phone AS contact FROM clean_customer_records WHERE phone <> 'Invalid phone'
    UNION
    SELECT customer_id, translate(email, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
    FROM clean_customer_records WHERE email LIKE '%@%'
), links AS (
    SELECT a.customer_id AS source, b.customer_id AS target
    FROM contacts a JOIN contacts b USING (contact)
    WHERE a.customer_id <> b.customer_id
), reach AS (
    SELECT customer_id, customer_id AS other FROM clean_customer_records WHERE customer_id IS NOT NULL
    UNION
    SELECT customer_id, target FROM reach JOIN links ON other = source
)
SELECT customer_id, min(other) AS cluster_id, count(DISTINCT other) AS cluster_size FROM reach GROUP BY ALL
