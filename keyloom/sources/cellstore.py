"""A wide-column table on Parquet: cells partitioned by family, sorted by row key.

The table is a folder: ``families`` lists its declared column families and
``cells`` holds ``(row_key, qualifier, value)`` partitioned by ``family``. A put
to a family the table does not declare fails the write. An existing table
never gains families.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyloom.operators.cells import CELL_COLUMNS
from keyloom.session import write_once


def declared_families(spark: SparkSession, table: str) -> list[str] | None:
    """Families of an existing table, or None when the table is absent."""
    try:
        rows = spark.read.parquet(f"{table}/families").collect()
    except AnalysisException:
        return None
    return sorted(r["family"] for r in rows)


def create_cell_table(spark: SparkSession, table: str, families: Sequence[str]) -> list[str]:
    """Create the table with ``families`` if absent; return the families it has."""
    existing = declared_families(spark, table)
    if existing is not None:
        return existing
    wanted = sorted({f for f in families})
    if not wanted or any(not f or "," in f for f in wanted):
        raise ValueError(f"invalid family list {families!r}")
    spark.createDataFrame([(f,) for f in wanted], "family string").coalesce(1).write.parquet(
        f"{table}/families"
    )
    return wanted


def write_cells(cells: DataFrame, table: str, families: Sequence[str], mode: str = "overwrite") -> None:
    """Write cells partitioned by family and range-partitioned and sorted by row
    key, so a reader of a key range touches few files. A cell of an undeclared
    family fails the job."""
    family = F.when(F.col("family").isin(list(families)), F.col("family")).otherwise(
        F.raise_error(F.concat(F.lit("put to undeclared family: "), F.coalesce(F.col("family"), F.lit("NULL"))))
    )
    checked = cells.select(*CELL_COLUMNS).withColumn("family", family)
    (
        checked.repartitionByRange("row_key")
        .sortWithinPartitions("family", "row_key", "qualifier")
        .write.mode(mode)
        .partitionBy("family")
        .parquet(f"{table}/cells")
    )


def read_cells(spark: SparkSession, table: str) -> DataFrame:
    """The cells of a table in ``(row_key, family, qualifier, value)`` order."""
    return (
        spark.read.option("basePath", f"{table}/cells")
        .schema("row_key string, qualifier string, value string, family string")
        .parquet(f"{table}/cells")
        .select(*CELL_COLUMNS)
    )


def save_cells(cells: DataFrame, fmt: str, mode: str = "append", path: str | None = None, **options) -> None:
    """Hand current cells to any Spark data source (a wide-column store
    connector, for one), passing writer options through."""
    writer = cells.select(*CELL_COLUMNS).write.format(fmt).mode(mode).options(**options)
    writer.save(path) if path is not None else writer.save()


def region_starts(cells: DataFrame, regions: int) -> list[tuple[int, str]]:
    """``(region_no, first row key)`` of up to ``regions`` key ranges of about equal size in
    bytes. A row belongs to the region in which its first byte falls, so none is split.

    Row sizes are summed within key ranges first; only the ranges' totals, one per
    partition, meet in one task."""
    size = sum(F.octet_length(c) for c in CELL_COLUMNS).cast("long")
    rows = cells.groupBy("row_key").agg(F.sum(size).alias("n_bytes"))
    rows = write_once(rows.repartitionByRange("row_key").withColumn("part", F.spark_partition_id()), "row-sizes")
    totals = rows.groupBy("part").agg(F.sum("n_bytes").alias("held"))
    everything = Window.partitionBy()
    earlier = everything.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select("part", F.coalesce(F.sum("held").over(earlier), F.lit(0)).alias("earlier"), F.sum("held").over(everything).alias("total"))
    before = F.sum("n_bytes").over(Window.partitionBy("part").orderBy("row_key")) - F.col("n_bytes")
    placed = rows.withColumn("before", before).join(totals, "part").withColumn("region_no", F.expr(f"int(1 + {regions} * (earlier + before) DIV total)"))
    starts = placed.groupBy("region_no").agg(F.min("row_key").alias("row_key"))
    return sorted((r["region_no"], r["row_key"]) for r in starts.collect())


def write_regions(cells: DataFrame, path: str, regions: int) -> DataFrame:
    """Write current cells for a bulk load: one folder per region, its files sorted by row
    key, family and qualifier, no two of which overlap in row keys. Returns the cells as written, with ``region_no``."""
    starts = region_starts(cells, regions)
    own = F.coalesce(*[F.when(F.col("row_key") >= key, no) for no, key in reversed(starts)], F.lit(1))
    (
        cells.select(*CELL_COLUMNS, own.alias("region_no")).repartitionByRange("row_key")
        .sortWithinPartitions("region_no", "row_key", "family", "qualifier")
        .write.partitionBy("region_no").parquet(path)
    )
    schema = ", ".join([*(f"{c} string" for c in CELL_COLUMNS), "region_no int"])
    return cells.sparkSession.read.schema(schema).parquet(path)


def region_report(written: DataFrame) -> DataFrame:
    """``(region_no, start_key, end_key, n_rows, n_cells, n_bytes)`` per region."""
    size = sum(F.octet_length(c) for c in CELL_COLUMNS).cast("long")
    rows = written.groupBy("region_no", "row_key").agg(F.count("*").alias("cells"), F.sum(size).alias("bytes"))
    return rows.groupBy("region_no").agg(
        F.min("row_key").alias("start_key"), F.max("row_key").alias("end_key"), F.count("*").alias("n_rows"),
        F.sum("cells").alias("n_cells"), F.sum("bytes").alias("n_bytes"),
    )
