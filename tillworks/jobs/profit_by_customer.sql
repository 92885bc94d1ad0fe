-- uses: gold_profit_agg
SELECT customer_name, sum(total_profit)::DECIMAL(30, 2) AS total_profit FROM gold_profit_agg GROUP BY ALL
