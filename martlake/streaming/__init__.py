"""Structured Streaming jobs: sales ingest, daily revenue, customer upserts, review append.

All sinks are written per micro-batch under a folder named by the batch id
and replaced when a batch is replayed after a restart, so together with the
query checkpoint every batch takes effect exactly once.
"""
