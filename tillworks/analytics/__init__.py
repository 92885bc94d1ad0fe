"""Sales, customer and market basket analytics. Each order line is counted once, regardless of customer history."""
