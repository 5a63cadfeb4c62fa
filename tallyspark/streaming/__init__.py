"""Structured Streaming jobs: weather ingest and roll-ups, index updates, search answers, moments.

Each job reads a folder of arriving Parquet files with ``readStream``, keeps its progress in a
checkpoint folder, and runs until stopped (or, with ``once=True``, over what has arrived). A
restart resumes from the checkpoint: sinks are either Spark's exactly-once file sink or an epoch
log written from ``foreachBatch`` keyed by the batch id, so a replayed batch is never counted
twice.
"""
