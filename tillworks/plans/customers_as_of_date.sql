-- uses: customer_history_null_safe
SELECT
    * EXCLUDE (is_current),
    count(*) FILTER (valid_from > TIMESTAMP '2023-06-30') OVER (PARTITION BY customer_id) AS later_versions
FROM customer_history_null_safe
QUALIFY valid_from <= TIMESTAMP '2023-06-30' AND TIMESTAMP '2023-06-30' < valid_to
