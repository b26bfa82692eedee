"""Ranked lexical search, reversed: the documents are streamed past the queries.

A block of query items is small, so an inverted index over its terms is broadcast.
Each task counts the terms of its documents, looks them up in the index and adds
up scores per item, keeping the best few documents of every item in a heap. The
tasks' heaps are merged in the end. Documents are read once for the corpus
statistics and once for the scores; neither texts nor postings are shuffled.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterable, Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyloom.llm.words import PUNCTUATION, batches_by_text
from keyloom.session import read_table, run_dir, ship_package

#: Items searched for in one pass over the documents. More items take more passes.
ITEMS_PER_PASS = 4096
#: Scores held at once in a task: documents times items.
SCORES = 1 << 22
#: Letters (A-Z lower-cased), digits and all non-ASCII bytes make terms; the rest separates them.
_TERM_BYTES = bytes(32 if cut else b for b, cut in enumerate(PUNCTUATION)).lower()


def terms_of(text: bytes) -> list[bytes]:
    """The terms of a text in UTF-8, in order and with repeats."""
    return text.translate(_TERM_BYTES).split()


class ItemIndex:
    """An inverted index over the terms of a block of items."""

    def __init__(self, items: list[tuple[int | None, str | None]]):
        self.ids = [item_id for item_id, _ in items]
        postings: dict[bytes, list[int]] = {}
        for place, (_, text) in enumerate(items):
            for term in set(terms_of((text or "").encode())):
                postings.setdefault(term, []).append(place)
        self.vocabulary = {term: i for i, term in enumerate(postings)}
        self.sizes = np.array([len(p) for p in postings.values()], dtype=np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.places = np.array([i for p in postings.values() for i in p], dtype=np.int64)

    def counts(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """``(size, document, term, times)``: the number of terms of each text, and how
        often each indexed term occurs in it."""
        split = [terms_of(t) for t in texts]
        sizes = np.array([len(s) for s in split], dtype=np.int64)
        known = np.fromiter((i for s in split for i in map(self.vocabulary.get, s, repeat(-1))), np.int64, int(sizes.sum()))
        key = np.repeat(np.arange(len(texts)), sizes) * len(self.vocabulary) + known
        pairs, times = np.unique(key[known >= 0], return_counts=True)
        document, term = np.divmod(pairs, max(len(self.vocabulary), 1))
        return sizes, document, term, times

    def scores(self, n_documents: int, document: np.ndarray, term: np.ndarray, worth: np.ndarray) -> np.ndarray:
        """Sums of ``worth`` by document and item, over the items that hold each term."""
        sizes = self.sizes[term]
        within = np.arange(int(sizes.sum())) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        places = self.places[np.repeat(self.starts[term], sizes) + within]
        total = np.zeros(n_documents * len(self.ids), dtype=np.int64)
        np.add.at(total, np.repeat(document * len(self.ids), sizes) + places, np.repeat(worth, sizes))
        return total.reshape(n_documents, len(self.ids))


def _statistics(docs: DataFrame, index) -> tuple[int, int, np.ndarray]:
    """Documents with a term, their terms with repeats, and for each indexed term
    the documents that hold it. One row per task and term is added up."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = index.value
        totals = np.zeros(len(own.vocabulary) + 2, dtype=np.int64)
        for _, texts in batches_by_text(batches):
            sizes, _, term, _ = own.counts(texts)
            totals[:-2] += np.bincount(term, minlength=len(own.vocabulary))
            totals[-2:] += np.count_nonzero(sizes), sizes.sum()
        seen = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(totals[seen])], names=["term", "n"])

    size = len(index.value.vocabulary)
    totals = np.zeros(size + 2, dtype=np.int64)
    for row in docs.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect():
        totals[row["term"]] = row["n"]
    return int(totals[-2]), int(totals[-1]), totals[:-2]


def _best_documents(docs: DataFrame, index, most: int) -> DataFrame:
    """``(item_id, doc_id, score)``: the ``most`` best documents of every item within each task."""
    n_docs, all_terms, held = _statistics(docs, index)
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for df in held.tolist()], dtype=np.int64)

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = index.value
        heaps: list[list[tuple[int, int]]] = [[] for _ in own.ids]
        least = np.ones(len(own.ids), dtype=np.int64)
        step = max(1, SCORES // max(len(own.ids), 1))
        for batch, texts in batches_by_text(batches):
            doc_ids = batch.column("doc_id").to_pylist()
            for at in range(0, len(texts), step):
                sizes, document, term, times = own.counts(texts[at : at + step])
                lengths = np.array([10 + 90 * n * n_docs // max(all_terms, 1) for n in sizes.tolist()], dtype=np.int64)
                worth = weights[term] * (1_000_000_000 * times // (1000 * times + 8 * lengths[document]))
                scores = own.scores(len(sizes), document, term, worth)
                if len(sizes) > most:  # most documents of this step cannot be among its own best
                    least = np.maximum(least, np.partition(scores, -most, axis=0)[-most])
                for i, item in zip(*(x.tolist() for x in np.nonzero(scores >= least))):
                    heap, entry = heaps[item], (int(scores[i, item]), -doc_ids[at + i])
                    if len(heap) < most:
                        heapq.heappush(heap, entry)
                    else:
                        heapq.heappushpop(heap, entry)
                    if len(heap) == most:
                        least[item] = heap[0][0]
        rows = [(own.ids[item], -doc_id, score) for item, heap in enumerate(heaps) for score, doc_id in heap]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], names=["item_id", "doc_id", "score"])

    known = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), "text")
    return known.mapInArrow(search, "item_id long, doc_id long, score long")


def ranked_documents(docs: DataFrame, items: DataFrame, most: int = 10) -> DataFrame:
    """``(item_id, rank, doc_id, score)``: for each row of ``items`` (``item_id``,
    ``text``) the ``most`` documents (``doc_id``, ``text``) that match its terms best,
    by BM25 in whole numbers; equal scores go by ascending id.

    Only documents that share a term with the item are listed. NULL and empty texts
    have no terms. Rows of ``items`` that repeat an id are one item with the terms
    of all. Every row of ``docs`` is a document of its own, also where rows
    repeat; those without an id count for the statistics only."""
    spark = docs.sparkSession
    ship_package(spark)
    texts = items.select(F.col("item_id").cast("long"), "text").distinct().groupBy("item_id").agg(F.concat_ws(" ", F.collect_list("text")).alias("text"))
    waiting = texts.orderBy("item_id").toLocalIterator()
    schema = "item_id long, doc_id long, score long"
    out = run_dir(spark, "best-documents")
    spark.createDataFrame([], schema).write.parquet(f"{out}/pass=0")
    number = 0
    while block := [(r["item_id"], r["text"]) for r in islice(waiting, ITEMS_PER_PASS)]:
        number += 1
        index = spark.sparkContext.broadcast(ItemIndex(block))
        _best_documents(docs, index, most).write.parquet(f"{out}/pass={number}")
        index.unpersist()
    best = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    found = spark.read.schema(schema).parquet(f"{out}/*")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most).select("item_id", "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    """The documents that come closest to each ``benchmark`` item, to see what leaked into the corpus."""
    return ranked_documents(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))
