"""Prepare a document table for training: drop toxic documents, drop junk, keep
one of each group of near duplicates, and pack the rest into sequences.

Every stage takes ``(spark, docs, base_dir)`` and returns a DataFrame, which is
written and read again before the next stage starts, so a failed run loses one
stage at most. All stages but the last keep the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keyloom.llm.minhash import first_of_each_group
from keyloom.llm.packing import pack_documents
from keyloom.llm.quality import without_junk
from keyloom.llm.toxicity import without_toxic
from keyloom.session import read_table, write_once


def drop_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    return without_toxic(docs, read_table(spark, base_dir, "labels"))


def drop_junk(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    return without_junk(docs, read_table(spark, base_dir, "labels"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    return first_of_each_group(docs)


def pack(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    return pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_junk),
    ("near_duplicates", drop_near_copies),
    ("packing", pack),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; the result is the packed pieces."""
    docs = read_table(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = write_once(stage(spark, docs, base_dir), name)
    return docs
