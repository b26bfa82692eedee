"""The query log read as a stream: request de-duplication and hourly counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.functions.temporal import parse_multi_format
from keyloom.functions.text import country_code
from keyloom.session import use_utc
from keyloom.streaming.common import parquet_stream, prefer_rocksdb_state, run_until_caught_up, state_partitions_for


def _backlog(spark: SparkSession, folder: str, pattern: str | None) -> DataFrame:
    reader = spark.read.option("pathGlobFilter", pattern) if pattern else spark.read
    return reader.parquet(folder)


def dedup_requests(
    spark: SparkSession, log_folder: str, pattern: str | None, out: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Emit each request once. The ids seen so far are streaming state in the
    checkpoint, so a restart emits no request twice; the file sink's own log
    makes every micro-batch's output appear exactly once."""
    prefer_rocksdb_state(spark)
    stream = parquet_stream(spark, log_folder, pattern, max_files_per_trigger).select("request_id", "uid", "sttime")
    writer = stream.dropDuplicates(["request_id"]).writeStream.format("parquet").option("path", out)
    backlog = _backlog(spark, log_folder, pattern)
    run_until_caught_up(writer.outputMode("append"), checkpoint, spark, state_partitions_for(spark, backlog))
    return spark.read.parquet(out)


def hourly_counts(
    spark: SparkSession, log_folder: str, pattern: str | None, out: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Requests and distinct users per UTC hour and country, kept up to date as
    the log streams in; no row is dropped for lateness.

    The stream de-duplicates requests (state in the checkpoint) and each
    micro-batch appends its new requests under its own batch id, then
    recomputes only the months those requests touch and overwrites just those
    month partitions of the hourly table. Replaying a batch rewrites the same
    folders, so the table is exact after any restart.
    """
    use_utc(spark)
    prefer_rocksdb_state(spark)
    ts = parse_multi_format(F.col("sttime"))
    stream = (
        parquet_stream(spark, log_folder, pattern, max_files_per_trigger)
        .select("request_id", "uid", "country", "sttime")
        .dropDuplicates(["request_id"])
        .where(ts.isNotNull())
        .select(
            "request_id",
            "uid",
            F.date_trunc("hour", ts).alias("hour_start"),
            country_code(F.col("country")).alias("country"),
        )
        .withColumn("month", F.date_format("hour_start", "yyyy-MM"))
    )
    requests_dir, hourly_dir = f"{out}/requests", f"{out}/hourly"

    def apply(batch: DataFrame, batch_id: int) -> None:
        written = f"{requests_dir}/batch_id={batch_id}"
        batch.write.mode("overwrite").partitionBy("month").parquet(written)
        # Read back, as using the micro-batch again would compute it again.
        months = spark.read.schema(batch.schema).parquet(written).select("month").distinct()
        # month is a partition column of the request table, so the semi-join
        # prunes the scan to the touched months.
        seen = spark.read.schema(batch.schema).parquet(requests_dir).join(months, "month", "left_semi")
        counts = seen.groupBy("month", "hour_start", "country").agg(
            F.count(F.lit(1)).alias("n_requests"), F.countDistinct("uid").alias("n_uids")
        )
        counts.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("month").parquet(
            hourly_dir
        )

    backlog = _backlog(spark, log_folder, pattern)
    run_until_caught_up(stream.writeStream.foreachBatch(apply), checkpoint, spark, state_partitions_for(spark, backlog))
    hourly = "hour_start timestamp, country string, n_requests long, n_uids long, month string"
    return spark.read.schema(hourly).parquet(hourly_dir).select("hour_start", "country", "n_requests", "n_uids")
