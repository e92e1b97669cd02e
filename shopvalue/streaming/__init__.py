"""Structured Streaming versions of ingest, cleaning and the running aggregates.

Every job reads a stream, keeps its progress in a checkpoint folder and
writes idempotently (the file sink's commit log, or a ``foreachBatch`` that
writes each batch's result or state version to its own ``batch_id=N``
folder), so stopping and restarting at any point neither loses nor repeats
input.
"""
