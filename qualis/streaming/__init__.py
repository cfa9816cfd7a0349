"""Structured Streaming jobs: incremental counts, scoring and log ingestion.

Every job reads its input with ``readStream``, keeps state only in Spark's
checkpointed state store, and writes through ``foreachBatch`` into a folder
per micro-batch (``batch_id=<n>``).  A replayed batch overwrites its own
folder, so a restart after a failure neither loses nor doubles rows.
"""
