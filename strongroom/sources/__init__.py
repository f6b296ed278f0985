"""Readers for landed source tables and Parquet-backed table storage."""
