"""Batch and streaming analytics for a news-headline feed, on PySpark."""

__version__ = "0.1.0"
