"""Structured Streaming jobs: bronze ingest, silver merge, fact append and hourly revenue.

Every job keeps a stream checkpoint under the lake, so a stopped job restarts where it left off:
file sources remember which files they have read, and each micro-batch's writes are idempotent
for its batch (a replayed batch overwrites its own output).
"""
