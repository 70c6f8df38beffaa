"""Readers and writers for Parquet tables, CSV files with headers and exported CSV lines."""
