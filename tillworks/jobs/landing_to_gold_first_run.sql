-- uses: landed_products as raw_products, landed_customers as raw_customers, landed_orders as raw_orders
-- uses: gold_profit_agg
SELECT * FROM gold_profit_agg
