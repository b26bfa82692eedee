"""Shared pieces of the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def parquet_stream(
    spark: SparkSession, folder: str, pattern: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Read the Parquet files of ``folder`` (only names matching ``pattern``, if
    given) as a stream under their stored schema; new files are picked up as
    they arrive."""
    sample = spark.read
    reader = spark.readStream
    if pattern:
        sample = sample.option("pathGlobFilter", pattern)
        reader = reader.option("pathGlobFilter", pattern)
    reader = reader.schema(sample.parquet(folder).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def prefer_rocksdb_state(spark: SparkSession) -> None:
    """Keep large de-duplication state on local disk (RocksDB) rather than the
    JVM heap, unless the session already chose a provider."""
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB_PROVIDER)


ROWS_PER_STATE_PARTITION = 1_000_000


def state_partitions_for(spark: SparkSession, backlog: DataFrame, minimum: int = 4) -> int:
    """State partitions for a new stream: one per million rows already waiting
    (a footer-level count), between ``minimum`` and the session's shuffle
    partition count. The number is fixed in the checkpoint at the first
    start, so later runs keep it."""
    limit = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    wanted = -(-backlog.count() // ROWS_PER_STATE_PARTITION)
    return max(1, min(limit, max(minimum, wanted)))


def run_until_caught_up(writer, checkpoint: str, spark: SparkSession | None = None,
                        state_partitions: int | None = None) -> None:
    """Process everything available now, then stop; progress is checkpointed.
    ``state_partitions`` sets the partition count a new checkpoint records for
    the stream's state (a restarted stream keeps its recorded count)."""
    key = "spark.sql.shuffle.partitions"
    previous = spark.conf.get(key) if spark is not None and state_partitions else None
    if previous is not None:
        spark.conf.set(key, str(state_partitions))
    try:
        query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
        query.awaitTermination()
    finally:
        if previous is not None:
            spark.conf.set(key, previous)
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
