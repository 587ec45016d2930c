"""Input sources: log files, Parquet tables, live feeds and recorded feeds."""
