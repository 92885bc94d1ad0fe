"""Structured Streaming jobs that keep warehouse tables up to date.

Each ``start_*`` function returns a running query. Restarting it on the same warehouse resumes from its
checkpoint. The functions that take ``(spark, data_dir)`` stream the delivery archive into a scratch warehouse.
"""
