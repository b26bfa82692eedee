"""The document table and its JSON-lines form.

A document table is Parquet with ``_id`` first, one row per id. Loads never
overwrite the folder they read: each load writes a new folder, which a caller
then treats as the current table.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

INDEX_NAME = re.compile(r"[a-z0-9.][a-z0-9._-]*")
# Times in JSON keep their microseconds.
JSON_TIMES = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def check_index_name(name: str) -> str:
    """The index name is lower-cased and must match ``^[a-z0-9.][a-z0-9._-]*$``."""
    lowered = (name or "").lower()
    if not INDEX_NAME.fullmatch(lowered):
        raise ValueError(f"invalid index name {name!r}")
    return lowered


def write_documents(docs: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write the document table. Rows are clustered by ``_id`` already (every
    merge groups on it), so no extra shuffle is added here."""
    docs.write.mode(mode).parquet(path)


def save_documents(docs: DataFrame, fmt: str, mode: str = "append", path: str | None = None, **options) -> None:
    """Hand the document table to any Spark data source (a search-engine
    connector, for one), passing writer options through; ``_id`` is the
    document id column."""
    writer = docs.write.format(fmt).mode(mode).options(**options)
    writer.save(path) if path is not None else writer.save()


def document_json(docs: DataFrame) -> DataFrame:
    """``(_id, doc)``: doc is the compact JSON object of the other non-NULL
    fields in column order (maps become objects)."""
    others = [F.col(f"`{c}`") for c in docs.columns if c != "_id"]
    return docs.select(F.col("_id").cast("string").alias("_id"), F.to_json(F.struct(*others), JSON_TIMES).alias("doc"))


def write_json_lines(docs: DataFrame, path: str) -> None:
    """One JSON line per document, ``{"_id": ..., <fields>}``, as a bulk loader
    expects; NULL fields are left out."""
    docs.select(F.to_json(F.struct(*[F.col(f"`{c}`") for c in docs.columns]), JSON_TIMES).alias("value")).write.mode(
        "overwrite"
    ).text(path)


def read_json_lines(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read JSON-lines documents back under the table's schema."""
    lines = spark.read.text(path)
    return lines.select(F.from_json("value", schema, JSON_TIMES).alias("d")).select("d.*")
