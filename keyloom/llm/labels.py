"""Bounded samples of labelled documents, and fitting classifiers on them."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: str | Column, folds: int) -> Column:
    """The document's fold: CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id.cast("string")) % folds


def texts_of(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """``(doc_id, text, label)`` of the ``chosen`` ids and labels, a bounded table. It is
    broadcast, so texts are not shuffled. An id that several rows bear names no text and is
    left out; there are never more rows than in ``chosen``."""
    once = docs.select("doc_id").join(F.broadcast(chosen), "doc_id").groupBy("doc_id", "label").count().where(F.col("count") == 1)
    return docs.select("doc_id", "text").join(F.broadcast(once.select("doc_id", "label")), "doc_id")


def labelled_ids(labels: DataFrame, label: str, most: int) -> DataFrame:
    """``(doc_id, label)`` of at most ``most`` labelled ids, chosen by a hash of the id. Rows
    without an id or a label are left out, and of repeated label rows the largest label counts."""
    return (
        labels.select("doc_id", F.col(label).cast("int").alias("label")).where("doc_id IS NOT NULL AND label IS NOT NULL")
        .groupBy("doc_id").agg(F.max("label").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    )


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, most: int) -> DataFrame:
    """``(doc_id, text, label)`` of at most ``most`` labelled documents."""
    return texts_of(docs, labelled_ids(labels, label, most))


def fit_in_task(sample: DataFrame, fit: Callable[[pa.Table], Any]) -> Any:
    """What ``fit`` makes of all rows of ``sample``, a bounded table; None if it has none.
    One task fits, so the driver holds the finished model and not the sample."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if found := [b for b in batches if b.num_rows]:
            yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(fit(pa.Table.from_batches(found)))], pa.binary())], names=["model"])

    models = sample.repartition(1).mapInArrow(run, "model binary").collect()
    return pickle.loads(models[0]["model"]) if models else None
