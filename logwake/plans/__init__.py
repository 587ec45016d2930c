"""Named queries over a data directory: functions of ``(spark, data_dir)`` that return a DataFrame.

A plan only connects input tables to an analysis, a job or a stream; any output it writes goes to a
new directory in shared storage. Where a plan can be expressed in SQL, an adjacent ``<NAME>_SQL``
constant holds a DuckDB reference query, written for clarity rather than speed. The tests compare
the two results.
"""
