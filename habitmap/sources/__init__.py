"""Readers and writers for Parquet tables, CSV exports and wide-column store cells."""
