"""The document index and the wide-column table as two views of the same persons."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.functions import readings
from keyloom.functions.temporal import format_millis, parse_multi_format
from keyloom.operators.cells import DEFAULT_FAMILY
from keyloom.plans.cells import current_stored_cells
from keyloom.plans.documents import stored_documents
from keyloom.session import run_dir
from keyloom.sources.documents import write_documents

#: How the index reads the cells it has a typed field for.
READERS = {
    "birthday": readings.epoch_time,
    "age": readings.integer,
    "description": lambda c: c,
    "decimal": readings.number,
    "attrs": readings.text_map,
    "nickname": lambda c: c,
}


def documents_from_cells(cells: DataFrame) -> DataFrame:
    """One typed document per row key of a current cell table. Cells without a field of
    their own, and those whose text does not fit its field, are kept in ``other``,
    by family and qualifier. An empty cell is NULL."""
    value = F.when(F.col("value") != "", F.col("value"))
    readable = F.lit(False)
    for name, read in READERS.items():
        readable = readable | ((F.col("qualifier") == name) & (F.col("value").isNull() | read(F.col("value")).isNotNull()))
    typed = (F.col("family") == DEFAULT_FAMILY) & readable
    marked = cells.withColumn("value", value).withColumn("typed", typed)
    rest = F.collect_list(F.when(~F.col("typed"), F.struct("qualifier", "value")))
    families = marked.groupBy("row_key", "family").agg(
        *[F.max(F.when(F.col("typed") & (F.col("qualifier") == name), F.col("value"))).alias(name) for name in READERS], rest.alias("rest")
    )
    other = F.collect_list(F.when(F.size("rest") > 0, F.struct("family", F.map_from_entries("rest"))))
    whole = families.groupBy(F.col("row_key").alias("_id")).agg(*[F.max(name).alias(name) for name in READERS], F.map_from_entries(other).alias("other"))
    fields = {name: read(F.col(name)) for name, read in READERS.items()}
    fields["birthday"] = format_millis(fields["birthday"])
    return whole.select("_id", *[c.alias(name) for name, c in fields.items()], "other")


def index_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build the document table of the stored wide-column table."""
    out = run_dir(spark, "cells-index")
    write_documents(documents_from_cells(current_stored_cells(spark, base_dir)), out)
    return spark.read.parquet(out)


def compare_stores(docs: DataFrame, cells: DataFrame) -> DataFrame:
    """``(_id, row_key, field, status, cell_value)``: every compared field of every
    document against the current cell under the document's name, and the cells that no
    document has. Several documents may share a name, and so a cell."""
    fields = {"birthday": "string", "age": "int", "description": "string", "decimal": "double"}
    each = [
        F.struct(F.lit(field).alias("field"), *[(F.col(f) if f == field else F.lit(None)).cast(t).alias(f) for f, t in fields.items()]) for field in fields
    ]
    d = docs.select("_id", "name", F.inline(F.array(*each))).alias("d")
    c = cells.where((F.col("family") == DEFAULT_FAMILY) & F.col("qualifier").isin(*fields)).select("row_key", "qualifier", "value").alias("c")
    value, born = F.col("value"), parse_multi_format(F.col("birthday"))
    equal = {
        "birthday": (born == readings.epoch_time(value)) | ((value == "") & (born == F.timestamp_millis(F.lit(0)))),
        "age": F.col("age") == readings.integer(value),
        "description": F.col("description") == value,
        "decimal": F.col("decimal") == readings.number(value),
    }
    same = F.lit(False)
    for field, condition in equal.items():
        empty = F.col(f"d.{field}").isNull() & (value == "")
        same = same | ((F.col("field") == field) & (empty | F.coalesce(condition, F.lit(False))))
    status = F.when(F.col("_id").isNull(), "missing_document").when(F.col("row_key").isNull(), "missing_cell").when(same, "equal").otherwise("different")
    return d.join(c, (F.col("name") == F.col("row_key")) & (F.col("field") == F.col("qualifier")), "full_outer").select(
        "_id", F.coalesce("name", "row_key").alias("row_key"), F.coalesce("field", "qualifier").alias("field"), status.alias("status"), value.alias("cell_value")
    )


def audit_stores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where the stored index and the stored cells agree on a person, and where not."""
    return compare_stores(stored_documents(spark, base_dir), current_stored_cells(spark, base_dir))
