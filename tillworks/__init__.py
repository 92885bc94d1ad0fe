"""Retail sales warehouse on Spark: loads landing files into bronze, silver and gold tables for analytics."""
