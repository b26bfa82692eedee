"""Keyed loads fed by streams: every micro-batch adds one folder to its table.

A micro-batch is known by the stream's own id, which its checkpoint keeps, and its
number. A replay after a restart is therefore skipped, while a stream with a new
checkpoint adds its rows to a table that already exists.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.operators.cells import CELL_COLUMNS, CELL_KEY
from keyloom.plans.index import DocumentIndex
from keyloom.session import use_utc
from keyloom.sources.folders import LoadFolders
from keyloom.streaming.common import parquet_stream, run_until_caught_up


def micro_batch_key(spark: SparkSession, checkpoint: str, batch_id: int) -> str:
    """The id that the checkpoint gave its stream, and the micro-batch's number."""
    stream = json.loads(spark.read.text(f"{checkpoint}/metadata").first()[0])["id"]
    return f"{stream}-{batch_id}"


def stream_documents(
    spark: SparkSession,
    feed_folder: str,
    pattern: str | None,
    index: DocumentIndex,
    checkpoint: str,
    key: Sequence[str],
    strategy: str = "upsert",
    order_by: str = "seq",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Load each micro-batch of the feed into an index under ``strategy`` and return
    the index's documents. Rows are applied in ``order_by`` order whichever
    micro-batch brings them. Rejected rows are kept beside each load."""
    use_utc(spark)

    def apply(batch: DataFrame, batch_id: int) -> None:
        index.load(batch, key, strategy, order_by, load_key=micro_batch_key(spark, checkpoint, batch_id), series="stream")

    writer = parquet_stream(spark, feed_folder, pattern, max_files_per_trigger).writeStream.foreachBatch(apply)
    run_until_caught_up(writer, checkpoint)
    return index.documents()


def stream_puts(
    spark: SparkSession,
    feed_folder: str,
    pattern: str | None,
    root: str,
    checkpoint: str,
    row_key: str,
    value: str,
    put_at: str,
    family: str,
    qualifier: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Apply single-cell puts as they stream in; the latest ``put_at`` wins per
    row key even when it arrives first. Each micro-batch stores its latest put per
    cell with its time, and reading takes the latest of all."""
    use_utc(spark)
    folders = LoadFolders(spark, root)

    def latest(puts: DataFrame) -> DataFrame:
        newest = F.max_by(F.struct("value", "put_at"), F.struct("put_at", "value")).alias("v")
        return puts.groupBy(*CELL_KEY).agg(newest).select(*CELL_KEY, "v.value", "v.put_at")

    def apply(batch: DataFrame, batch_id: int) -> None:
        load_key = micro_batch_key(spark, checkpoint, batch_id)
        if folders.holds(load_key):
            return
        puts = batch.select(
            F.col(row_key).alias("row_key"),
            F.lit(family).alias("family"),
            F.lit(qualifier).alias("qualifier"),
            F.coalesce(F.col(value), F.lit("")).alias("value"),
            F.col(put_at).alias("put_at"),
        )
        folder = folders.new_folder()
        latest(puts).write.parquet(folder)
        folders.record(load_key, folder)

    writer = parquet_stream(spark, feed_folder, pattern, max_files_per_trigger).writeStream.foreachBatch(apply)
    run_until_caught_up(writer, checkpoint)
    loads = folders.all()
    if not loads:
        raise AnalysisException("no puts were applied")
    return latest(spark.read.parquet(*[load.folder for load in loads])).select(*CELL_COLUMNS)
