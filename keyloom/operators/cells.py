"""Rows to cells and back, and the latest-put-wins rule of a wide-column table.

A cell table is ``(row_key, family, qualifier, value)`` with every value a
string. Versions are ordered by a struct so the winner of each cell is found
with one partially-aggregated ``max_by`` per cell key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyloom.functions.cells import cell_text

CELL_KEY = ["row_key", "family", "qualifier"]
CELL_COLUMNS = CELL_KEY + ["value"]
DEFAULT_FAMILY = "uc"


def family_or_default(family: str | None) -> str:
    """A NULL or blank family means ``uc``."""
    return family if family is not None and family.strip() else DEFAULT_FAMILY


def rows_to_cells(
    df: DataFrame,
    row_key: str,
    family: str | None = DEFAULT_FAMILY,
    keep: Sequence[str] = (),
    exclude: Sequence[str] = (),
) -> DataFrame:
    """One cell per non-key column, named after the column, in one projection and
    one ``unpivot`` (no shuffle). ``keep`` carries extra columns, such as a put
    order, along with every cell without turning them into cells."""
    if row_key not in df.columns:
        raise ValueError(f"row key column missing: {row_key}")
    skip = {row_key, *keep, *exclude}
    fields = [f for f in df.schema.fields if f.name not in skip]
    qualifiers = [f.name for f in fields]
    base = df.select(
        F.col(f"`{row_key}`").cast("string").alias("row_key"),
        *[F.col(f"`{k}`") for k in keep],
        *[cell_text(F.col(f"`{f.name}`"), f.dataType).alias(f.name) for f in fields],
    )
    cells = base.unpivot(["row_key", *keep], qualifiers, "qualifier", "value")
    return cells.select(
        "row_key", F.lit(family_or_default(family)).alias("family"), "qualifier", "value", *keep
    )


def fixed_cells(df: DataFrame, key: str, value: str, family: str, qualifier: str) -> DataFrame:
    """Key-value pairs as cells under one fixed family and qualifier; a NULL
    value is stored as ``''``. Other columns (such as a put time) are kept."""
    rest = [c for c in df.columns if c not in (key, value)]
    return df.select(
        F.col(f"`{key}`").cast("string").alias("row_key"),
        F.lit(family).alias("family"),
        F.lit(qualifier).alias("qualifier"),
        F.coalesce(F.col(f"`{value}`").cast("string"), F.lit("")).alias("value"),
        *[F.col(f"`{c}`") for c in rest],
    )


def latest_cells(versions: DataFrame, order: Column) -> DataFrame:
    """One row per cell key holding the value of its greatest ``order``."""
    return versions.groupBy(*CELL_KEY).agg(F.max_by("value", order).alias("value"))


def stored_version_order(written_at: str = "written_at") -> Column:
    """Stored versions: later write first, then the greater value on a tie."""
    return F.struct(F.lit(0), F.col(written_at).cast("timestamp"), F.lit(None).cast("long"), F.col("value"))


def collapse_versions(stored: DataFrame, written_at: str = "written_at") -> DataFrame:
    """Current cells of a versioned cell table."""
    return latest_cells(stored, stored_version_order(written_at))


def merge_puts(stored: DataFrame | None, puts: DataFrame, order: str, written_at: str = "written_at"):
    """Apply ordered puts on top of stored versions: all stored versions precede
    every put, the latest put wins per cell, cells not written survive."""
    put_order = F.struct(
        F.lit(1), F.lit(None).cast("timestamp"), F.col(order).cast("long"), F.col("value")
    )
    versions = puts.select(*CELL_COLUMNS, put_order.alias("__ord"))
    if stored is not None:
        versions = versions.unionByName(
            stored.select(*CELL_COLUMNS, stored_version_order(written_at).alias("__ord"))
        )
    return latest_cells(versions, F.col("__ord"))


def cells_to_rows(cells: DataFrame, qualifiers: Sequence[str], family: str = DEFAULT_FAMILY) -> DataFrame:
    """One wide row per row key with a cell of ``family``; a missing qualifier
    reads NULL and qualifiers not listed are ignored. The qualifier list is
    given, so the pivot needs no extra pass over the data."""
    return (
        cells.where(F.col("family") == family)
        .groupBy("row_key")
        .pivot("qualifier", list(qualifiers))
        .agg(F.first("value"))
    )


def qualifier_stats(cells: DataFrame) -> DataFrame:
    """Per family and qualifier: cells, empty cells, distinct row keys, longest value."""
    return cells.groupBy("family", "qualifier").agg(
        F.count(F.lit(1)).alias("n_cells"),
        F.count(F.when(F.col("value") == "", 1)).alias("n_empty"),
        F.countDistinct("row_key").alias("n_row_keys"),
        F.max(F.char_length("value")).cast("int").alias("max_chars"),
    )
