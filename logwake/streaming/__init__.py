"""Structured Streaming jobs over a feed of raw log lines.

Each ``start_`` function takes a streaming DataFrame of lines, an output target (a folder or,
unless noted otherwise, a MongoDB URI) and a checkpoint location, and returns the running query.
Restarting with the same checkpoint resumes the query where it stopped.

For jobs that accept ``lateness_seconds``, events later than that threshold are dropped and their
state is evicted. With ``None``, all late events are processed and state grows without bound.
"""
