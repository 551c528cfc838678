"""Structured Streaming versions of the ingest and monitoring jobs.

Each job reads a folder of Parquet files as they arrive, runs until the
files present at start are processed (``availableNow``; a long-running
deployment would use a processing-time trigger instead) and keeps its
progress in a checkpoint under the warehouse, so a restart resumes where it
stopped.  Sinks are ``foreachBatch`` writers whose appends are keyed by row
identity, which makes a replayed micro-batch a no-op: output is exactly once.
"""
