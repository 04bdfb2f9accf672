"""Readers and writers: Parquet tables, JSON-lines datasets, delivered CSV bodies."""
