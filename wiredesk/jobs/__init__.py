"""Batch jobs that read stored input and publish tables or files."""
