"""Readers: Parquet tables, loose JSON-lines feeds, CSV text, incremental scans and file fetches."""
