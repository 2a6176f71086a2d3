"""Structured Streaming versions of the ingest and summary jobs.

Every stream checkpoints its progress and state, and writes each micro-batch
through an idempotent sink: a batch that is replayed after a failure replaces
its own output instead of adding to it. Restarting a stream from its
checkpoint therefore neither loses nor repeats input.
"""
