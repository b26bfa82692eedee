"""Toxicity scores from FTRL-proximal logistic regression over hashed word n-grams.

Features are the distinct words, word pairs and pairs with one word skipped,
hashed into ``2 ** BITS`` slots. Per-coordinate learning rates fit rare words
quickly, and the L1 term leaves a few thousand non-zero weights, which every task
receives as one small array.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.llm.labels import fit_in_task, fold, labelled_sample
from keyloom.llm.words import PUNCTUATION, batches_by_text, mix, word_hashes
from keyloom.session import read_table, ship_package

BITS = 20
FIT_ROWS = 12_000


def _features(words: np.ndarray) -> list[np.ndarray]:
    """Slots of the words, the adjacent pairs and the pairs around one word."""
    pairs = [mix(words[:-gap] * np.uint64(2 * gap + 1) + words[gap:]) for gap in (1, 2) if len(words) > gap]
    return [(h >> np.uint64(64 - BITS)).astype(np.int64) for h in (words, *pairs)]


class FtrlModel:
    """Logistic regression fitted one document at a time by FTRL-proximal."""

    def __init__(self, alpha: float = 1.0, beta: float = 1.0, l1: float = 5.0, l2: float = 0.1):
        self.alpha, self.beta, self.l1, self.l2 = alpha, beta, l1, l2
        self.z = np.zeros((1 << BITS) + 1)
        self.n = np.zeros((1 << BITS) + 1)

    def weights(self, at: np.ndarray | slice = slice(None)) -> np.ndarray:
        z, n = self.z[at], self.n[at]
        shrunk = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0)
        return -shrunk / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)

    def learn(self, slots: np.ndarray, label: int) -> None:
        """One step; ``slots`` are distinct and include the bias slot."""
        w = self.weights(slots)
        error = 1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - label
        n = self.n[slots]
        self.z[slots] += error - (np.sqrt(n + error * error) - np.sqrt(n)) / self.alpha * w
        self.n[slots] = n + error * error


def _learned(rows: pa.Table, epochs: int) -> tuple[np.ndarray, np.ndarray, float] | None:
    """The model of a table ``(doc_id, label, slots)``; None if it has no toxic text."""
    rows = rows.sort_by("doc_id")
    labels = rows.column("label").to_numpy()
    if not labels.any():
        return None
    texts = [np.append(np.frombuffer(x.as_buffer(), np.int32), 1 << BITS) for x in rows.column("slots")]
    model = FtrlModel()
    order = np.random.default_rng(5)
    for _ in range(epochs):
        for i in order.permutation(len(texts)):
            model.learn(texts[i], int(labels[i]))
    weights = model.weights()
    slots = np.flatnonzero(weights[:-1])
    return slots, weights[slots], float(weights[-1])


def fit(sample: DataFrame, epochs: int = 4) -> tuple[np.ndarray, np.ndarray, float]:
    """``(slots, weights, bias)`` of the non-zero weights. ``sample`` has ``text``
    and a 0/1 ``label`` and is bounded by its maker; only the weights reach the driver."""
    ship_package(sample.sparkSession)

    def extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in batches_by_text(batches):
            words, at = word_hashes(texts, PUNCTUATION)
            slots = [np.unique(np.concatenate(_features(words[a:b]))).astype(np.int32) for a, b in zip(at[:-1], at[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), batch.column("label"), pa.array([s.tobytes() for s in slots], pa.binary())],
                names=["doc_id", "label", "slots"],
            )

    rows = sample.mapInArrow(extract, "doc_id long, label int, slots binary")
    # With nothing toxic to learn from, nothing is toxic.
    return fit_in_task(rows, lambda table: _learned(table, epochs)) or (np.empty(0, np.int64), np.empty(0), -30.0)


class Scorer:
    """Scores of texts under a fitted model, 0 to 1. Empty texts get the score of the bias alone."""

    def __init__(self, model: tuple[np.ndarray, np.ndarray, float]):
        slots, values, self.bias = model
        self.table = np.zeros(1 << BITS)
        self.table[slots] = values

    def __call__(self, texts: list[bytes]) -> np.ndarray:
        words, at = word_hashes(texts, PUNCTUATION)
        hits = []
        for gap, found in enumerate(_features(words)):
            where = np.flatnonzero(self.table[found])
            text = np.searchsorted(at, where, side="right") - 1
            inside = where + gap < at[text + 1]  # a pair must not cross into the next text
            hits.append((text[inside] << BITS) + found[where[inside]])
        distinct = np.unique(np.concatenate(hits))
        total = self.bias + np.bincount(distinct >> BITS, self.table[distinct & ((1 << BITS) - 1)], len(texts))
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def scored(docs: DataFrame, model: tuple[np.ndarray, np.ndarray, float]) -> DataFrame:
    """``(doc_id, score)`` per row of ``docs``. NULL counts as the empty text."""
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scores = Scorer(shared.value)
        for batch, texts in batches_by_text(batches):
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").cast(pa.int64()), pa.array(scores(texts))], names=["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id long, score double")


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document; fold 2 of 4 is held out from fitting."""
    docs = read_table(spark, base_dir, "documents")
    labels = read_table(spark, base_dir, "labels").where(fold("doc_id", 4) != 2)
    model = fit(labelled_sample(docs, labels, "toxic", FIT_ROWS))
    return scored(docs, model).select(
        "doc_id", F.coalesce(fold("doc_id", 4) == 2, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )


def without_toxic(docs: DataFrame, labels: DataFrame, reject_at: float = 0.3) -> DataFrame:
    """The rows of ``docs`` that score below ``reject_at``. Each row is judged by
    its own text, whether its id is NULL, repeated or neither."""
    shared = docs.sparkSession.sparkContext.broadcast(fit(labelled_sample(docs, labels, "toxic", FIT_ROWS)))
    ship_package(docs.sparkSession)

    def keep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scores = Scorer(shared.value)
        for batch, texts in batches_by_text(batches):
            yield batch.filter(pa.array(scores(texts) < reject_at))

    return docs.mapInArrow(keep, docs.schema)
