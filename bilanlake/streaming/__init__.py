"""Streaming jobs that update tables incrementally as files arrive and resume from checkpoints.

No job uses a watermark: snapshots are backfilled months late, and late data must not be dropped.
"""
