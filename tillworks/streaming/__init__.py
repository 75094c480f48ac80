"""Structured Streaming jobs that update tables incrementally.

Duplicates and late data can arrive with unbounded delay, so a watermark cannot bound the state
store without dropping rows. State is instead persisted in partitioned tables, and each micro-batch
is applied idempotently so that it is safe to replay.
"""
