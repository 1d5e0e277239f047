"""Structured Streaming jobs: bronze ingest, feed normalization and request scoring.

They reuse the batch operators unchanged (all narrow), append Parquet each
micro-batch and keep progress in a checkpoint, so a restart resumes where
the last committed batch ended, with nothing lost or written twice.
"""
