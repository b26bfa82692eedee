"""The two keyed loads: Parquet rows into a document table and into a cell table.

Arguments are checked before anything is read or written. Rows whose key
cannot be used go to a reject output instead of failing the load.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.functions.convert import doc_normalize
from keyloom.functions.keys import check_key_columns, with_doc_id
from keyloom.operators import merge as M
from keyloom.operators.cells import family_or_default, merge_puts, rows_to_cells
from keyloom.operators.terms import check_analyzed_fields, term_table
from keyloom.sources.cellstore import create_cell_table, read_cells, write_cells
from keyloom.sources.documents import check_index_name


@dataclass
class DocumentLoad:
    documents: DataFrame
    rejects: DataFrame | None
    terms: DataFrame | None = None


def key_rejects(batch: DataFrame, key: Sequence[str], reject_empty: bool = False) -> DataFrame:
    """Rows whose key cannot make an id: a NULL part (``null_key``) or, with
    ``reject_empty``, an empty text part (``empty_key``)."""
    null_part = F.lit(False)
    empty_part = F.lit(False)
    for k in key:
        null_part = null_part | F.col(f"`{k}`").isNull()
        empty_part = empty_part | (F.col(f"`{k}`").cast("string") == "")
    reason = F.when(null_part, "null_key")
    if reject_empty:
        reason = reason.when(empty_part, "empty_key")
    return batch.withColumn("reason", reason).where(F.col("reason").isNotNull())


def accepted_rows(batch: DataFrame, key: Sequence[str], reject_empty: bool = False) -> DataFrame:
    """Rows whose key parts are all present (and, with ``reject_empty``, not empty)."""
    cond = F.lit(True)
    for k in key:
        cond = cond & F.col(f"`{k}`").isNotNull()
        if reject_empty:
            cond = cond & (F.col(f"`{k}`").cast("string") != "")
    return batch.where(cond)


def prepare_documents(batch: DataFrame, key: Sequence[str], safe_ids: bool = False):
    """Split a batch into rows that get an id and rows rejected for their key.
    The id is taken from the raw values, then every column is normalised for
    the document store (dates to millisecond text, decimals to doubles)."""
    key = list(key)
    if not key:
        return doc_normalize(batch), None
    check_key_columns(batch, key)
    good = accepted_rows(batch, key)
    docs = doc_normalize(with_doc_id(good, key, safe=safe_ids))
    return docs, key_rejects(batch, key)


def load_documents(
    batch: DataFrame,
    existing: DataFrame | None = None,
    key: Sequence[str] | str | None = (),
    strategy: str | None = M.REPLACE,
    analyzers: Mapping[str, Sequence[str]] | None = None,
    order_by: str = "seq",
    recreate: bool = False,
    index_name: str = "documents",
    safe_ids: bool = False,
    load_id: str | None = None,
) -> DocumentLoad:
    """Parquet rows -> ids -> normalised fields -> conflict rule -> documents
    (and, with ``analyzers``, the term table of the merged documents).

    With no key every row becomes a new document and the strategy is ignored.
    ``recreate`` discards the stored documents first. Terms are derived from
    the merged table, so text a load replaced leaves no terms behind.
    """
    check_index_name(index_name)
    if isinstance(key, str):
        key = [k for k in key.split(",")] if key.strip() else []
    key = list(key or [])
    rule = M.resolve_strategy(strategy)
    if key:
        check_key_columns(batch, key)
    if analyzers:
        check_analyzed_fields(batch, analyzers)
    old = None if recreate else existing
    docs, rejects = prepare_documents(batch, key, safe_ids)
    if not key:
        merged = M.merge_append(old, docs, load_id)
    else:
        merged = M.merge(old, docs, rule, order_by)
    terms = term_table(merged, analyzers) if analyzers else None
    return DocumentLoad(merged, rejects, terms)


def load_cells(
    spark: SparkSession,
    batch: DataFrame,
    table: str,
    row_key: str,
    family: str | None = None,
    existing: DataFrame | None = None,
    order_by: str | None = "seq",
    existing_families: Sequence[str] = (),
) -> tuple[DataFrame, DataFrame]:
    """Parquet rows -> string cells -> latest put per cell -> cell table.

    ``existing`` holds stored versions ``(row_key, family, qualifier, value,
    written_at)``; they all precede the batch, whose puts are ordered by
    ``order_by``. The table is created with the load's family (and the stored
    ones) if absent. Returns the written cells and the rejected rows (NULL or
    empty row key).
    """
    fam = family_or_default(family)
    if row_key not in batch.columns:
        raise ValueError(f"row key column missing: {row_key}")
    families = create_cell_table(spark, table, [fam, *existing_families])
    if fam not in families:
        raise ValueError(f"table {table} has no family {fam!r}; a table never gains families")
    rejects = key_rejects(batch, [row_key], reject_empty=True)
    good = accepted_rows(batch, [row_key], reject_empty=True)
    order = F.col(order_by) if order_by else F.lit(0)
    puts = rows_to_cells(good.withColumn("__put_order", order.cast("long")), row_key, fam, keep=["__put_order"])
    cells = merge_puts(existing, puts, "__put_order")
    write_cells(cells, table, families)
    return read_cells(spark, table), rejects
