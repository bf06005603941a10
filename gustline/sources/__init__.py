"""Readers and writers: Parquet tables, JSON and CSV folders, landing files."""
