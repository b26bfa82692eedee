"""Quality scores from positive-unlabelled learning.

Trusted good documents and unlabelled web text fit a linear model by minimising
the non-negative unbiased risk: the loss of the unlabelled text as negatives, less
the share of it that the class prior says is good, never let below zero. The prior
is estimated from the same two samples. No document has to be marked bad, and such
marks are not read.

The features describe a text's shape, not its topic: how kinds of characters
follow each other, how words repeat, how long words are. They work in any
language with spaces.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.llm.labels import fit_in_task, fold, labelled_ids, texts_of
from keyloom.llm.words import batches_by_text, word_hashes
from keyloom.session import read_table, ship_package

#: At most so many good texts, and as many unlabelled ones, fit the model.
FIT_ROWS = 10_000
_KINDS = ["abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t\r", "\n", ".,", ";:?", "!", "'\"()-", "#$%&*+/<=>@[\\]^_`{|}~"]
_KIND = np.full(256, len(_KINDS), dtype=np.int64)
for _i, _chars in enumerate(_KINDS):
    _KIND[[ord(c) for c in _chars]] = _i
_N = len(_KINDS) + 1
WIDTH = _N * _N + 5


def shape_features(texts: list[bytes]) -> np.ndarray:
    """One row of ``WIDTH`` features per text; an empty text gives zeros."""
    out = np.zeros((len(texts), WIDTH), dtype=np.float32)
    words, at = word_hashes(texts)
    for i, text in enumerate(texts):
        own = words[at[i] : at[i + 1]]
        if not len(own):
            continue
        kinds = _KIND[np.frombuffer(text, dtype=np.uint8)]
        pairs = np.bincount(kinds[:-1] * _N + kinds[1:], minlength=_N * _N) / len(kinds)
        out[i, : _N * _N] = np.sqrt(pairs)
        # Distinct words among 64 neighbours: unlike the share in the whole text, it doesn't fall with length.
        whole = len(own) // 64 * 64
        spans = own[:whole].reshape(-1, 64) if whole else own[None]
        if 0 < whole < len(own):  # the last 64 words, so that the end counts too
            spans = np.vstack([spans, own[-64:]])
        spans = np.sort(spans, axis=1)
        fresh = (spans[:, 1:] != spans[:, :-1]).mean(axis=1) if spans.shape[1] > 1 else np.ones(1)
        out[i, _N * _N :] = fresh.mean(), fresh.min(), (own[1:] == own[:-1]).mean() if len(own) > 1 else 0, np.log(len(text) / len(own)), 1
    return out


def fit(good: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 800) -> np.ndarray:
    """Weights for standardised-free use: the last one belongs to the constant
    feature. Minimises the non-negative risk with logistic loss by Adam."""
    mean, spread = unlabelled.mean(axis=0), unlabelled.std(axis=0) + 1e-2
    mean[-1], spread[-1] = 0, 1
    p, u = (good - mean) / spread, (unlabelled - mean) / spread
    w = np.zeros(p.shape[1])
    first, second = np.zeros_like(w), np.zeros_like(w)
    falls = lambda x: 1 / (1 + np.exp(np.clip(x, -30, 30)))
    for step in range(1, steps + 1):
        fp, fu = p @ w, u @ w
        as_bad = np.logaddexp(0, fu).mean() - prior * np.logaddexp(0, fp).mean()
        bad_slope = (u.T @ (1 - falls(fu))) / len(u) - prior * (p.T @ (1 - falls(fp))) / len(p)
        # Below zero the model overfits the unlabelled part: step back out of it.
        slope = -prior * (p.T @ falls(fp)) / len(p) + bad_slope if as_bad >= 0 else -bad_slope
        slope = slope + 1e-4 * w
        first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope**2
        w -= 0.03 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    scaled = w / spread
    scaled[-1] = w[-1] - (w[:-1] / spread[:-1]) @ mean[:-1]
    return scaled


def _features(docs: DataFrame, extra: list[str]) -> DataFrame:
    def build(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in batches_by_text(batches):
            rows = pa.array([r.tobytes() for r in shape_features(texts)], pa.binary())
            yield pa.RecordBatch.from_arrays([*(batch.column(c).cast(pa.int64()) for c in extra), rows], names=[*extra, "features"])

    return docs.select(*extra, "text").mapInArrow(build, ", ".join([*(f"{c} long" for c in extra), "features binary"]))


def class_prior(good: np.ndarray, unlabelled: np.ndarray) -> float:
    """The share of good texts among the unlabelled, from scores of texts that the scoring
    model has not seen. Above a high score nearly all unlabelled texts are good, so there
    the share of them compared with the share of good texts gives the prior. The score to
    cut at is the one with the least upper bound, by Hoeffding's inequality at 95%."""
    cuts = np.unique(good)
    above = [1 - np.searchsorted(np.sort(scores), cuts) / len(scores) for scores in (good, unlabelled)]
    slack = sum(np.sqrt(np.log(40) / (2 * len(scores))) for scores in (good, unlabelled))
    best = int(((above[1] + slack) / above[0]).argmin())
    return float(np.clip(above[1][best] / above[0][best], 0.01, 1))


def fit_from_positives(good: np.ndarray, unlabelled: np.ndarray) -> np.ndarray:
    """Estimate the prior with a model of one half of the texts on the other half, then fit all."""
    if min(len(good), len(unlabelled)) < 2:
        return fit(good, unlabelled, 0.5)
    draw = np.random.default_rng(7)  # ids may follow a pattern, so halves by place wouldn't be alike
    good, unlabelled = draw.permutation(good), draw.permutation(unlabelled)
    first = fit(good[::2], unlabelled[::2], 0.5)
    return fit(good, unlabelled, class_prior(good[1::2] @ first, unlabelled[1::2] @ first))


def _learned(rows: pa.Table) -> np.ndarray | None:
    """The weights from a table ``(doc_id, label, features)``; None if it has no good text."""
    rows = rows.sort_by([("doc_id", "ascending"), ("label", "ascending")])
    x = np.frombuffer(b"".join(v.as_py() for v in rows.column("features")), np.float32).reshape(-1, WIDTH).astype(float)
    good = rows.column("label").to_numpy() == 1
    return fit_from_positives(x[good], x[~good]) if good.any() else None


def model_from(docs: DataFrame, labels: DataFrame, most: int = FIT_ROWS) -> np.ndarray:
    """Fit on at most ``most`` documents marked 1, the trusted good texts, and ``most`` of
    all documents whatever their marks, the unlabelled text. Both are chosen by a hash of
    the id. Without good documents every score is 0.5."""
    ship_package(docs.sparkSession)
    trusted = labelled_ids(labels.where("quality = 1"), "quality", most)
    some = docs.select("doc_id").where("doc_id IS NOT NULL").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    chosen = trusted.unionByName(some.withColumn("label", F.lit(0)))
    weights = fit_in_task(_features(texts_of(docs, chosen), ["doc_id", "label"]), _learned)
    return np.zeros(WIDTH) if weights is None else weights


def text_scores(texts: list[bytes], weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(shape_features(texts) @ weights, -30, 30)))


def scored(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """``(doc_id, score)`` per row of ``docs``, 0 to 1. NULL and empty texts, which
    have no shape, score 0.5 at most."""
    ship_package(docs.sparkSession)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in batches_by_text(batches):
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").cast(pa.int64()), pa.array(text_scores(texts, weights))], names=["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id long, score double")


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality of every document; fold 0 of 5 is held out from fitting."""
    docs = read_table(spark, base_dir, "documents")
    labels = read_table(spark, base_dir, "labels").where(fold("doc_id", 5) != 0)
    return scored(docs, model_from(docs.where(fold("doc_id", 5) != 0), labels)).select(
        "doc_id", F.coalesce(fold("doc_id", 5) == 0, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )


def without_junk(docs: DataFrame, labels: DataFrame, keep_from: float = 0.3) -> DataFrame:
    """The rows of ``docs`` that score at least ``keep_from``. Each row is judged by
    its own text, whether its id is NULL, repeated or neither."""
    weights = model_from(docs, labels)

    def keep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in batches_by_text(batches):
            yield batch.filter(pa.array(text_scores(texts, weights) >= keep_from))

    return docs.mapInArrow(keep, docs.schema)
