"""Structured Streaming jobs: incremental ingestion and tables kept current as logs stream in.

Every job is checkpointed and restartable.  Sinks are either Spark's
exactly-once file sink (append) or ``foreachBatch`` merges that write one
folder per batch id, so a replayed batch overwrites its own output instead
of adding to it.
"""
