"""Batch jobs that read logs and keep stored tables up to date."""
