"""Batch and streaming analytics for web-server access logs, on Spark DataFrames."""

__version__ = "0.1.0"
