"""Structured Streaming jobs.

These jobs must never drop late-arriving messages, so their state could never be evicted from a
state store. State that grows with the feed is therefore kept in tables, where it can be pruned,
joined with skew handling and read by other jobs. The state store holds only hourly counts.
"""
