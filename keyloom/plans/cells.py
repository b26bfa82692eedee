"""Cell-table jobs: person and log loads into the wide-column table, the
key-value feed, and reads and profiles of the current cells."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.functions.cells import cell_text
from keyloom.functions.convert import date_suffix_typing, doc_normalize
from keyloom.functions.keys import doc_id_single
from keyloom.operators.cells import (
    CELL_KEY,
    cells_to_rows,
    collapse_versions,
    fixed_cells,
    latest_cells,
    merge_puts,
    qualifier_stats,
    rows_to_cells,
)
from keyloom.plans.incremental import apply_batches
from keyloom.plans.loads import accepted_rows, key_rejects, load_cells
from keyloom.session import read_table, run_dir, use_utc
from keyloom.sources.cellstore import create_cell_table, read_cells, region_report, write_cells, write_regions
from keyloom.sources.documents import write_documents
from keyloom.sources.folders import LoadFolders

PERSON_CELL_COLUMNS = ["birthday", "age", "description", "decimal", "attrs"]
STORED_QUALIFIERS = ["birthday", "age", "description", "decimal", "attrs", "nickname", "batch_no", "seq"]
KV_FAMILY, KV_QUALIFIER = "column_family", "column_qualifier"


def _persons(spark, base_dir):
    use_utc(spark)
    return read_table(spark, base_dir, "person_batches")


def _stored_cells(spark, base_dir):
    use_utc(spark)
    return read_table(spark, base_dir, "stored_cells")


def _families(stored: DataFrame) -> list[str]:
    """Families the stored table declares (a handful of names)."""
    return sorted(r[0] for r in stored.select("family").distinct().collect())


def person_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    """Seven cells per person row under row key name, family uc, no merging."""
    return rows_to_cells(_persons(spark, base_dir), "name", "uc")


def person_cell_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cell text of the birthday, age, description, decimal and attrs of every person row (one row per seq)."""
    rows = _persons(spark, base_dir).dropDuplicates(["seq"])
    fields = {f.name: f.dataType for f in rows.schema.fields}
    return rows.select(
        "seq", *[cell_text(F.col(c), fields[c]).alias(f"{c}_cell") for c in PERSON_CELL_COLUMNS]
    )


def current_stored_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored cell table with versions collapsed: the latest put per cell."""
    return collapse_versions(_stored_cells(spark, base_dir))


def stored_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """The current uc cells read back as one wide row per row key."""
    return cells_to_rows(current_stored_cells(spark, base_dir), STORED_QUALIFIERS)


def stored_cell_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Profile of the current cells per family and qualifier."""
    return qualifier_stats(current_stored_cells(spark, base_dir))


def cell_sink(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the current cells into a table declaring uc and meta, read back."""
    table = run_dir(spark, "cells-sink")
    families = create_cell_table(spark, table, ["uc", "meta"])
    write_cells(current_stored_cells(spark, base_dir), table, families)
    return read_cells(spark, table)


def person_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """All person batches onto the stored cells; latest put wins per cell."""
    stored = _stored_cells(spark, base_dir)
    table = run_dir(spark, "cells-persons")
    _, rejects = load_cells(
        spark, _persons(spark, base_dir), table, "name", "uc", existing=stored, order_by="seq",
        existing_families=_families(stored),
    )
    rejects.write.parquet(f"{table}/rejects")
    return read_cells(spark, table)


def bulk_load_regions(spark: SparkSession, base_dir: str, regions: int = 16) -> DataFrame:
    """The loaded person cells as sorted files in key ranges of about equal size, so that
    a bulk load makes no region a hot spot; reports the ranges."""
    return region_report(write_regions(person_load(spark, base_dir), run_dir(spark, "regions"), regions))


def person_load_incremental(spark: SparkSession, base_dir: str, target: str | None = None,
                            stop_after: int | None = None) -> DataFrame:
    """Person batches applied one at a time onto the stored cells. Each batch adds a
    folder with its latest put per cell; reading takes the latest of all, so a
    batch costs the same however large the table is."""
    folders = LoadFolders(spark, target or run_dir(spark, "cells-incremental"))

    def step(batch: DataFrame, load_key: str) -> None:
        good = accepted_rows(batch, ["name"], reject_empty=True)
        puts = rows_to_cells(good.withColumn("put_order", F.col("seq").cast("long")), "name", "uc", keep=["put_order"])
        newest = F.max_by(F.struct("value", "put_order"), F.struct("put_order", "value")).alias("v")
        folder = folders.new_folder()
        puts.groupBy(*CELL_KEY).agg(newest).select(*CELL_KEY, "v.value", "v.put_order").write.parquet(f"{folder}/cells")
        key_rejects(batch, ["name"], reject_empty=True).write.parquet(f"{folder}/rejects")
        folders.record(load_key, folder)

    apply_batches(_persons(spark, base_dir), folders.holds, step, stop_after=stop_after)
    stored, loads = _stored_cells(spark, base_dir), folders.all()
    if not loads:
        return collapse_versions(stored)
    return merge_puts(stored, spark.read.parquet(*[f"{load.folder}/cells" for load in loads]), "put_order")


def kv_current(spark: SparkSession, base_dir: str) -> DataFrame:
    """Key-value puts under one family and qualifier; the latest put_at wins."""
    use_utc(spark)
    puts = read_table(spark, base_dir, "kv_puts")
    cells = fixed_cells(puts, "rowkey", "value", KV_FAMILY, KV_QUALIFIER)
    return latest_cells(cells, F.col("put_at"))


def kv_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the key-value feed's current cells into a table declaring its one family, and read it back."""
    table = run_dir(spark, "cells-kv")
    families = create_cell_table(spark, table, [KV_FAMILY])
    write_cells(kv_current(spark, base_dir), table, families)
    return read_cells(spark, table)


def kv_rowkey_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current key-value cells per date prefix (``y/m/d`` before the first '-')."""
    cells = kv_load(spark, base_dir)
    prefix = F.substring_index(F.col("row_key"), "-", 1)
    readable = F.col("row_key").contains("-") & prefix.rlike(r"^\d{4}/\d{1,2}/\d{1,2}$")
    day = F.when(readable, F.try_to_timestamp(prefix, F.lit("y/M/d")).cast("date"))
    return cells.groupBy(day.alias("day")).agg(
        F.countDistinct("row_key").alias("n_keys"),
        F.count(F.when(F.col("value") == "", 1)).alias("n_empty"),
    )


def kv_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per row key: puts, empty puts, first and last put and the last value."""
    use_utc(spark)
    puts = read_table(spark, base_dir, "kv_puts").dropDuplicates(["put_at"])
    return puts.groupBy("rowkey").agg(
        F.count(F.lit(1)).alias("n_puts"),
        F.count(F.when(F.col("value").isNull() | (F.col("value") == ""), 1)).alias("n_empty"),
        F.min("put_at").alias("first_put"),
        F.max("put_at").alias("last_put"),
        F.coalesce(F.max_by("value", "put_at"), F.lit("")).alias("last_value"),
    )


def query_log_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    """The query log as cells keyed on request_id (re-sends give the same cells,
    so requests are de-duplicated before they are turned into cells)."""
    log = read_table(spark, base_dir, "query_log").dropDuplicates(["request_id"])
    table = run_dir(spark, "cells-query-log")
    families = create_cell_table(spark, table, ["uc"])
    write_cells(rows_to_cells(log, "request_id", "uc"), table, families)
    return read_cells(spark, table)


def part_record_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    """The nested record table as cells keyed on id (nested values as compact JSON)."""
    records = read_table(spark, base_dir, "part_records")
    table = run_dir(spark, "cells-part-records")
    families = create_cell_table(spark, table, ["uc"])
    write_cells(rows_to_cells(records, "id", "uc"), table, families)
    return read_cells(spark, table)


def part_record_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records into a fresh document index keyed on id, ``*__date`` typed."""
    use_utc(spark)
    records = read_table(spark, base_dir, "part_records")
    docs = doc_normalize(date_suffix_typing(records)).select(
        doc_id_single(F.col("id")).alias("_id"), *records.columns
    )
    out = run_dir(spark, "documents-part-records")
    write_documents(docs, out, mode="overwrite")
    return spark.read.parquet(out)


def row_key_collisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row keys that several persons (distinct name and birthday) write to in
    the cell load keyed on name, so their cells overwrite each other."""
    rows = _persons(spark, base_dir).where(F.col("name").isNotNull() & (F.col("name") != ""))
    persons = rows.groupBy("name", "birthday").agg(F.countDistinct("seq").alias("n"))
    return (
        persons.groupBy(F.col("name").alias("row_key"))
        .agg(F.count(F.lit(1)).alias("n_persons"), F.sum("n").cast("long").alias("n_rows"))
        .where(F.col("n_persons") >= 2)
    )


def version_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many versions the stored cell table keeps per family and qualifier:
    cells, all versions, the most versions of one cell and the cells holding
    more than one, to size version retention of the wide-column table."""
    per_cell = _stored_cells(spark, base_dir).groupBy("row_key", "family", "qualifier").agg(
        F.count(F.lit(1)).alias("n")
    )
    return per_cell.groupBy("family", "qualifier").agg(
        F.count(F.lit(1)).alias("n_cells"),
        F.sum("n").cast("long").alias("n_versions"),
        F.max("n").cast("long").alias("max_versions"),
        F.count(F.when(F.col("n") > 1, 1)).alias("n_multi_version"),
    )
