"""Readers for Parquet input tables, landed JSON responses and CSV files."""
