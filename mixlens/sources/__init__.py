"""Readers and writers: Parquet tables, CSV, raw JSON and event logs, and result files."""
