"""Readers for the raw feed, the CSV snapshots and the Parquet tables."""
