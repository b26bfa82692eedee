"""Structured Streaming forms of the loads and log reports.

Streams read Parquet files as they arrive, keep their progress in a
checkpoint under the shared folder, and write through ``foreachBatch`` steps
that are idempotent per batch id, so a restart neither loses nor repeats rows.
"""
