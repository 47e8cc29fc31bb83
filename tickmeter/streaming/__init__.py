"""Structured Streaming jobs: file ingest with quarantine, running aggregates, per-ticker results.

Every job reads a folder of arriving files with a declared schema and keeps
its progress in a checkpoint folder, so a restart resumes after the last
committed micro-batch: no file is lost or read twice.  Outputs are written by
``foreachBatch`` into ``batch_id=<n>`` partitions with dynamic partition
overwrite, so a micro-batch replayed after a failure replaces its own output
instead of adding to it.  Readers in each module turn those folders into the
current result.  Run a job with ``trigger='available_now'`` for incremental
batch loads, or with a processing-time interval to keep it running.
"""
