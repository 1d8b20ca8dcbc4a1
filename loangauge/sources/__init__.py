"""Readers and writers for Parquet and CSV tables, incoming files, persisted state and the JSON report."""
