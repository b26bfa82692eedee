"""Streaming jobs over the input folder: each runs its stream until it has
caught up with the files present, then returns the resulting table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keyloom.plans.index import DocumentIndex
from keyloom.session import read_table, run_dir, use_utc
from keyloom.streaming.loads import stream_documents, stream_puts
from keyloom.streaming.query_log import dedup_requests, hourly_counts


def _source(base_dir: str, name: str) -> tuple[str, None]:
    """Where a stream finds one table, be it a single file or a folder of part files.
    A stream takes a single file only from a path pattern, so the name is given as one."""
    return f"{base_dir.rstrip('/')}/{{{name}.parquet}}", None


def stream_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """De-duplicate the query log read as a stream."""
    out = run_dir(spark, "stream-dedup")
    return dedup_requests(spark, *_source(base_dir, "query_log"), f"{out}/rows", f"{out}/checkpoint")


def stream_hourly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly request and user counts of the query log read as a stream."""
    out = run_dir(spark, "stream-hourly")
    return hourly_counts(spark, *_source(base_dir, "query_log"), f"{out}/tables", f"{out}/checkpoint")


def stream_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Upsert the person feed read as a stream into the stored index."""
    use_utc(spark)
    out = run_dir(spark, "stream-upsert")
    index = DocumentIndex(spark, out, "persons")
    index.put_table(read_table(spark, base_dir, "stored_documents"))
    return stream_documents(
        spark, *_source(base_dir, "person_batches"), index, f"{out}/checkpoint",
        key=["name", "birthday"], strategy="upsert",
    )


def stream_kv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply the key-value feed read as a stream to a cell table."""
    out = run_dir(spark, "stream-kv")
    return stream_puts(
        spark, *_source(base_dir, "kv_puts"), f"{out}/table", f"{out}/checkpoint",
        row_key="rowkey", value="value", put_at="put_at", family="column_family", qualifier="column_qualifier",
    )
