-- uses: customer_history_null_safe
SELECT
    * EXCLUDE (valid_from, valid_to, is_current),
    valid_from AS current_since,
    min(valid_from) OVER (PARTITION BY customer_id) AS first_seen,
    count(*) OVER (PARTITION BY customer_id) AS versions
FROM customer_history_null_safe
QUALIFY is_current = 1
