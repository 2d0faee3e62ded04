"""Structured Streaming versions of the protection, run-log, quality and dimension jobs.

Every query keeps its progress in a checkpoint location, and every sink is idempotent per
micro-batch (file sink with its commit log, or `foreachBatch` writes keyed by batch id or
guarded by an anti-join), so a stop and restart neither skips nor repeats input.
"""
