"""Readers and writers for Parquet tables and CSV exports."""
