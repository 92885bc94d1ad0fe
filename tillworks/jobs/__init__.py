"""Batch jobs that write warehouse tables.

Functions that take a ``Warehouse`` implement the jobs. Functions that take ``(spark, data_dir)`` run those jobs
against the raw archive in a scratch warehouse and return the stored result.
"""
