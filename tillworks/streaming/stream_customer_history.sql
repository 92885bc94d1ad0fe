-- uses: customer_history_null_safe
SELECT * FROM customer_history_null_safe
