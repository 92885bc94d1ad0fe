"""Readers for archived deliveries and landing files."""
