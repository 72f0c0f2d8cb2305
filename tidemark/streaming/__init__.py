"""Continuous versions of the jobs on Structured Streaming.

Every job reads its feed as a file stream, tracks event time with a
watermark, writes idempotent per-batch output (a replayed micro-batch
rewrites its own output) and keeps its progress in a checkpoint, so a stopped
job resumes without lost or repeated output.
"""
