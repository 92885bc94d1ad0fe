-- uses: orders_with_current_attributes
SELECT * FROM orders_with_current_attributes
