"""Readers for the capacity tables: Parquet folders, a relational database, uploaded files."""
