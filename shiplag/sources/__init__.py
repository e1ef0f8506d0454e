"""Readers and writers for CSV exports, JSON logs and Parquet tables."""
