"""Structured Streaming jobs: ingest of raw request and delivery files into
month-partitioned tables, live delivery counters and the live traffic mart.

All of them read landing folders as file streams in file order (oldest
first), keep their progress and aggregation state in a checkpoint, and write
each micro-batch so that a replayed batch replaces its own output instead of
adding to it; a stopped job restarted on the same checkpoint therefore neither
loses nor repeats rows.
"""
