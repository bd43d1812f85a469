"""Structured Streaming jobs over change logs and landing tables.

Sinks are idempotent per micro-batch: foreachBatch writers overwrite the
partition of their own batch id, so a batch replayed after a failure replaces
what it wrote before. Progress lives in each query's checkpoint folder.
"""
