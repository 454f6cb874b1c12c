"""Readers and writers: Parquet tables, CSV files, message topics and relational databases."""
