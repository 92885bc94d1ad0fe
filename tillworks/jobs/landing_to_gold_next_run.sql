-- uses: all_product_loads as raw_products, all_customer_loads as raw_customers, landed_orders as raw_orders
-- uses: gold_profit_agg
SELECT * FROM gold_profit_agg
