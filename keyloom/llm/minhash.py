"""Near-duplicate documents by MinHash with tensored banding.

A document is the set of its distinct ``k``-word shingles. Two small collections
of ``groups`` band hashes (``rows`` minhashes each) are computed per document,
and every pair of one hash from each collection keys a table: ``groups ** 2``
tables from ``2 * groups * rows`` minhashes, where independent tables would need
``2 * groups ** 2 * rows``. Candidates sharing a table key are confirmed on their
full sets, and confirmed links are joined into components.

No bucket is expanded into all its pairs. Documents with equal sets are collapsed
first. Each bucket then links its members to one pseudo-random hub; since every
table has its own hub, a group of near copies gets many different spokes. Only
buckets that still span several components afterwards are compared further, and
only across those components.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.llm.words import batches_by_text, mix, shingle_hashes, word_hashes
from keyloom.operators.graph import connected_components
from keyloom.session import read_table, ship_package, write_once

GROUPS, ROWS = 8, 3
PARITY_WORDS = 16


def _minhashes(sets: list[np.ndarray], count: int) -> np.ndarray:
    """``count`` minhashes of every non-empty set, one row per set."""
    flat = np.concatenate(sets)
    starts = np.cumsum([0, *(len(s) for s in sets[:-1])])
    factors = np.random.default_rng(7).integers(1, 1 << 63, count, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    return np.stack([np.minimum.reduceat((flat * f) >> np.uint64(32), starts) for f in factors], axis=1)


def _sets(texts: list[bytes], k: int) -> list[np.ndarray]:
    words, at = word_hashes(texts)
    return [np.unique(shingle_hashes(words[a:b], k)) for a, b in zip(at[:-1], at[1:])]


def _parity(shingles: np.ndarray) -> np.ndarray:
    bits = np.bincount((shingles >> np.uint64(40)).astype(np.int64) % (64 * PARITY_WORDS), minlength=64 * PARITY_WORDS)
    return np.packbits((bits & 1).astype(np.uint8)).view(np.int64)


def signatures(docs: DataFrame, k: int, groups: int = GROUPS, rows: int = ROWS) -> DataFrame:
    """``(doc_id, n_shingles, set_hash, bands, parity)`` per row of ``docs``:
    ``bands`` holds both collections of band hashes (NULL for an empty set).
    ``parity`` is a bitmap in which every shingle flips one bit, so two bitmaps
    differ in at most as many bits as the sets differ in shingles."""

    def sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in batches_by_text(batches):
            sets = _sets(texts, k)
            full = [s for s in sets if len(s)]
            bands = iter(())
            if full:
                low = _minhashes(full, 2 * groups * rows)
                banded = np.zeros((len(full), 2 * groups), dtype=np.uint64)
                for r in range(rows):
                    banded = mix(banded * np.uint64(31) + low[:, r::rows] + np.uint64(1))
                bands = iter(banded.view(np.int64).tolist())
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").cast(pa.int64()),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([int(mix(s).sum(dtype=np.uint64).view(np.int64)) for s in sets], pa.int64()),
                    pa.array([next(bands) if len(s) else None for s in sets], pa.list_(pa.int64())),
                    pa.array([_parity(s) for s in sets], pa.list_(pa.int64())),
                ],
                names=["doc_id", "n_shingles", "set_hash", "bands", "parity"],
            )

    return docs.select("doc_id", "text").mapInArrow(
        sign, "doc_id long, n_shingles long, set_hash long, bands array<long>, parity array<long>"
    )


def _table_keys(members: DataFrame, groups: int) -> DataFrame:
    """``(key, doc_id)`` for each pair of a band hash from either collection."""
    first = members.select("doc_id", "bands", F.posexplode(F.slice("bands", 1, groups)).alias("i", "a"))
    both = first.select("doc_id", "i", "a", F.posexplode(F.slice("bands", groups + 1, groups)).alias("j", "b"))
    return both.select(F.xxhash64("i", "a", "j", "b").alias("key"), "doc_id")


def _possible(percent: int) -> Column:
    """Whether sets ``a`` and ``b`` can reach the similarity, by their sizes and
    by the bits their parity maps differ in. Rules out no pair that reaches it."""
    differing = reduce(
        lambda x, y: x + y,
        (F.bit_count(F.col("parity_a")[i].bitwiseXOR(F.col("parity_b")[i])) for i in range(PARITY_WORDS)),
    )
    return (F.least("n_a", "n_b") * 100 >= F.greatest("n_a", "n_b") * percent) & (
        differing * (100 + percent) <= (F.col("n_a") + F.col("n_b")) * (100 - percent)
    )


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full shingle sets reach the similarity."""

    def check(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good = []
            for x, y in zip(batch.column("set_a"), batch.column("set_b")):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                merged = np.concatenate([x, y])
                merged.sort(kind="stable")
                shared = int(np.count_nonzero(merged[1:] == merged[:-1]))
                good.append(100 * shared >= percent * (len(merged) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(good, pa.bool_()))

    left, right = sets.toDF("a", "set_a"), sets.toDF("b", "set_b")
    return pairs.join(left, "a").join(right, "b").select("a", "b", "set_a", "set_b").mapInArrow(check, "a long, b long")


def _full_sets(docs: DataFrame, pairs: DataFrame, k: int) -> DataFrame:
    """``(doc_id, shingles)`` of the documents in ``pairs``, hashes sorted."""

    def build(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in batches_by_text(batches):
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), pa.array([s.tobytes() for s in _sets(texts, k)], pa.binary())],
                names=["doc_id", "shingles"],
            )

    wanted = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    rows = docs.select(F.col("doc_id").cast("long"), "text").join(wanted, "doc_id", "left_semi")
    return rows.mapInArrow(build, "doc_id long, shingles binary")


def _components(links: DataFrame) -> DataFrame:
    ends = links.select(F.explode(F.array("a", "b")).alias("node"))
    return write_once(connected_components(ends, links.toDF("src", "dst")), "components")


def _across(pairs: DataFrame, components: DataFrame) -> DataFrame:
    """Pairs whose ends aren't in one component yet."""
    label = components.select("node", "component")
    return (
        pairs.join(label.toDF("a", "c_a"), "a", "left")
        .join(label.toDF("b", "c_b"), "b", "left")
        .where(F.coalesce("c_a", "a") != F.coalesce("c_b", "b"))
        .select("a", "b")
    )


def near_duplicates(docs: DataFrame, k: int = 5, percent: int = 80, groups: int = GROUPS, rows: int = ROWS) -> DataFrame:
    """``(doc_id, n_shingles, component_id, kept)``, one row per row of ``docs``
    (columns ``doc_id`` and ``text``; others are ignored).

    Documents are linked when ``100 * |A ∩ B| >= percent * |A ∪ B|`` over their
    shingle sets; ``component_id`` is the smallest id reachable over links and
    ``kept`` marks the document that bears it. A text of fewer than ``k`` words is
    one shingle. NULL and empty texts link with nothing. Rows repeating an id are
    one document to the links. Rows without an id get a NULL component and are
    kept. A pair exactly at 85% shares a table with probability 0.999.
    """
    spark = docs.sparkSession
    ship_package(spark)
    signed = write_once(signatures(docs, k, groups, rows), "signatures")
    full = signed.where("bands IS NOT NULL AND doc_id IS NOT NULL")
    classes = write_once(
        full.groupBy("set_hash", "n_shingles").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies")).where("copies > 1"),
        "classes",
    )
    copies = write_once(
        full.join(classes, ["set_hash", "n_shingles"]).where("doc_id != first_id").select("doc_id", "first_id").distinct(), "copies"
    )
    members = full.join(copies, "doc_id", "left_anti").dropDuplicates(["doc_id"])

    keys = _table_keys(members, groups)
    mask = F.xxhash64(F.col("key"), F.lit(1))
    buckets = write_once(
        keys.groupBy("key").agg(F.min(F.col("doc_id").bitwiseXOR(mask)).alias("m"), F.count("*").alias("n"))
        .where("n > 1").select("key", F.col("m").bitwiseXOR(mask).alias("hub")),
        "buckets",
    )
    held = write_once(keys.join(buckets, "key"), "held")
    spokes = held.where("doc_id != hub").select(
        F.least("doc_id", "hub").alias("a"), F.greatest("doc_id", "hub").alias("b")
    ).distinct()
    size = members.select("doc_id", "n_shingles", "parity")
    pairs = write_once(
        spokes.join(size.toDF("a", "n_a", "parity_a"), "a").join(size.toDF("b", "n_b", "parity_b"), "b")
        .where(_possible(percent)).select("a", "b"),
        "pairs",
    )
    # One link per document first: it joins most groups, and what lies within a component needs no check.
    first = pairs.groupBy("b").agg(F.min("a").alias("a")).select("a", "b")
    sets = write_once(_full_sets(docs, pairs, k).dropDuplicates(["doc_id"]), "sets")
    links = write_once(_confirmed(first, sets, percent), "links")
    found = _components(links)
    rest = _across(pairs.join(first, ["a", "b"], "left_anti"), found)
    links = links.unionByName(write_once(_confirmed(rest, sets, percent), "links"))
    found = _components(links)

    # Buckets that still span components: compare what lies outside the hub's component with the rest.
    label = found.select("node", "component")
    labelled = (
        held.join(label.toDF("doc_id", "own"), "doc_id", "left").join(label.toDF("hub", "hubs"), "hub", "left")
        .select("key", "doc_id", F.coalesce("own", "doc_id").alias("component"), F.coalesce("hubs", "hub").alias("hub_component"))
    )
    strays = write_once(labelled.where("component != hub_component").join(size, "doc_id"), "strays")
    rest = write_once(labelled.join(strays.select("key").distinct(), "key", "left_semi").join(size, "doc_id"), "rest")
    late = write_once(
        strays.toDF("doc_a", "key", "component_a", "hub_component", "n_a", "parity_a")
        .join(rest.toDF("doc_b", "key", "component_b", "hub_component_b", "n_b", "parity_b"), "key")
        .where((F.col("component_a") != F.col("component_b")) & _possible(percent))
        .select(F.least("doc_a", "doc_b").alias("a"), F.greatest("doc_a", "doc_b").alias("b"))
        .distinct()
        .join(pairs, ["a", "b"], "left_anti"),
        "late",
    )
    late_sets = _full_sets(docs, late, k).dropDuplicates(["doc_id"])
    links = links.unionByName(write_once(_confirmed(late, late_sets, percent), "links"))
    found = _components(links)

    joined = copies.join(found.toDF("first_id", "component"), "first_id", "left").select(
        "doc_id", F.coalesce("component", "first_id").alias("component")
    )
    labels = write_once(joined.unionByName(found.toDF("doc_id", "component")), "labels")
    component = F.coalesce("component", "doc_id")
    return signed.join(labels, "doc_id", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept")
    )


def document_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate components of ``documents``: three-word shingles, 85% similar."""
    return near_duplicates(read_table(spark, base_dir, "documents"), k=3, percent=85)


def first_of_each_group(docs: DataFrame) -> DataFrame:
    """``docs`` with one document per group of near duplicates (five-word shingles, 80%
    similar). Rows that repeat an id are judged by their texts: of equal ones one stays, and
    unlike ones all stay. Rows without an id stay."""
    counts = docs.where("doc_id IS NOT NULL").groupBy("doc_id").count()
    repeated = write_once(counts.where(F.col("count") > 1).select("doc_id"), "repeated-ids")
    text = F.xxhash64("text")
    first = write_once(docs.join(repeated, "doc_id").groupBy("doc_id").agg(F.min(text).alias("__first")), "first-texts")
    # One text of a repeated id goes by the id, the others by large numbers of their own.
    other = F.xxhash64("doc_id", "text").bitwiseAND(F.lit((1 << 61) - 1)) + F.lit(1 << 62)
    own = F.when(F.col("__first") != text, other).otherwise(F.col("doc_id"))
    keyed = docs.join(first, "doc_id", "left").withColumn("__key", own)
    groups = near_duplicates(keyed.select(F.col("__key").alias("doc_id"), "text"))
    gone = write_once(groups.where("NOT kept").select(F.col("doc_id").alias("__key")).distinct(), "near-copies")
    left = keyed.join(gone, "__key", "left_anti")
    once = left.where("__first IS NOT NULL").dropDuplicates(["__key"])
    return left.where("__first IS NULL").unionByName(once).select(docs.columns)
