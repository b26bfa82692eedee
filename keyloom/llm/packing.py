"""Pack tokenized documents into training sequences of fixed length.

Documents are cut where a full sequence ends, and the remainders are packed as a
cutting-stock problem. One task plans it from the histogram of piece lengths. A
linear program over patterns (which lengths share a sequence) is solved by column
generation: a knapsack over the current prices finds the pattern worth adding.
The rounded patterns then take documents by their rank within their length, so
assigning them is a join with a small table.
"""

from __future__ import annotations

import os
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyloom.llm.words import batches_by_text
from keyloom.session import read_table, ship_package, write_once

CAPACITY = 4096
END_ID = 2
#: Room is planned in units of so many tokens. Lengths are rounded up to one unit,
#: to two above a quarter of a sequence and to four above half of it: fine steps
#: matter where many pieces share a sequence, and fewer sizes are planned sooner.
UNIT = 8
CACHED_WORDS = 1_000_000


class WordTokenizer:
    """A ``tokenizers`` model whose words never span white space, with the ids
    of words seen before kept as little-endian unsigned 32-bit bytes."""

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self.model = Tokenizer.from_str(definition)
        self.model.encode_special_tokens = True
        self.known: dict[str, bytes] = {"": b""}

    def encode(self, texts: list[bytes]) -> list[bytes]:
        split = [t.decode("utf-8", "replace").replace("\n", " ").split(" ") for t in texts]
        new = list(set().union(*split).difference(self.known))
        if len(self.known) + len(new) > CACHED_WORDS:
            self.known = {"": b""}
            new = list(set().union(*split) - {""})
        for word, found in zip(new, self.model.encode_batch_fast(new, add_special_tokens=False)):
            self.known[word] = np.array(found.ids, dtype="<u4").tobytes()
        return [b"".join(map(self.known.__getitem__, words)) for words in split]


@lru_cache(maxsize=1)
def shared_tokenizer(definition: str) -> WordTokenizer:
    """The process's tokenizer: a worker that runs several tasks keeps the words it knows."""
    return WordTokenizer(definition)


def token_pieces(docs: DataFrame, definition: str, capacity: int = CAPACITY, with_ids: bool = False) -> DataFrame:
    """``(doc_id, start, length, ids_crc32, doc_tokens)`` per piece of at most
    ``capacity`` ids; every document ends with ``END_ID``. ``with_ids`` adds the
    ids themselves as little-endian unsigned 32-bit bytes."""
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(definition)
    end = np.array([END_ID], dtype="<u4").tobytes()
    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", *["ids"] * with_ids]

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = shared_tokenizer(shared.value)
        for batch, texts in batches_by_text(batches):
            rows = []
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), tokenizer.encode(texts)):
                ids += end
                total = len(ids) // 4
                for start in range(0, total, capacity):
                    piece = ids[4 * start : 4 * (start + capacity)]
                    rows.append((doc_id, start, len(piece) // 4, zlib.crc32(piece), total, piece)[: len(names)])
            kinds = [*[pa.int64()] * 5, pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        cut, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long" + ", ids binary" * with_ids
    )


def _best_pattern(sizes: np.ndarray, prices: np.ndarray, room: int) -> tuple[float, np.ndarray]:
    """The most valuable multiset of ``sizes`` that fits ``room`` (knapsack)."""
    worth = np.zeros(room + 1)
    took = np.full(room + 1, -1)
    for space in range(1, room + 1):
        fits = np.searchsorted(sizes, space, side="right")
        worth[space] = worth[space - 1]
        if fits:
            values = worth[space - sizes[:fits]] + prices[:fits]
            best = int(values.argmax())
            if values[best] > worth[space] + 1e-12:
                worth[space], took[space] = values[best], best
    pattern, space = np.zeros(len(sizes)), room
    while space > 0:
        if took[space] < 0:
            space -= 1
        else:
            pattern[took[space]] += 1
            space -= sizes[took[space]]
    return worth[room], pattern


def _first_patterns(sizes: np.ndarray, need: np.ndarray, room: int) -> np.ndarray:
    """A basis to start from: the fullest pattern of the sizes left, large ones
    first, is used until one of them runs out. Each pattern ends another size, so
    the patterns are independent."""
    left, open_sizes = need.copy(), np.arange(len(sizes))
    basis = np.zeros((len(sizes), len(sizes)))
    while len(open_sizes):
        own = sizes[open_sizes]
        _, pattern = _best_pattern(own, own + own.astype(float) ** 2 / (100 * room), room)
        ratios = np.where(pattern > 0, left[open_sizes] / np.maximum(pattern, 1), np.inf)
        out = int(ratios.argmin())
        basis[open_sizes, open_sizes[out]] = pattern
        left[open_sizes] -= ratios[out] * pattern
        open_sizes = np.delete(open_sizes, out)
    return basis


def plan_patterns(demand: dict[int, int], room: int, gap: float = 2e-3) -> list[tuple[dict[int, int], int]]:
    """Patterns ``({size: pieces}, sequences)`` that hold exactly ``demand``
    pieces of each size, each within ``room``. The linear program stops within
    ``gap`` of its optimum, or when as many steps as there are sizes bring no such gain;
    what rounding down leaves is packed largest first."""
    sizes = np.array(sorted(demand))
    if not len(sizes):
        return []
    need = np.array([demand[s] for s in sizes], dtype=float)
    # Equal ratios can make the simplex steps go in circles; slightly uneven demand has none.
    uneven = need + np.random.default_rng(11).uniform(1e-4, 1e-2, len(sizes))
    basis = _first_patterns(sizes, uneven, room)
    inverse = np.linalg.inv(basis)
    area, best, best_step, step = sizes @ uneven / room, np.inf, 0, 0
    while True:
        used = inverse @ uneven
        total = used.sum()
        if total < best * (1 - gap):
            best, best_step = total, step
        if total <= area * (1 + gap) or step - best_step > len(sizes):
            break
        value, pattern = _best_pattern(sizes, inverse.sum(axis=0), room)
        if value <= 1 + gap:
            break
        change = inverse @ pattern
        usable = change > 1e-7
        ratios = np.where(usable, np.maximum(used, 0) / np.where(usable, change, 1), np.inf)
        out = int(np.where(ratios <= ratios.min() + 1e-9, change, -np.inf).argmax())  # of ties, the stablest pivot
        basis[:, out] = pattern
        step += 1
        if step % 50 == 0:
            inverse = np.linalg.inv(basis)
        else:
            pivot = inverse[out] / change[out]
            inverse -= np.outer(change, pivot)
            inverse[out] = pivot
    times = np.floor(np.maximum(np.linalg.solve(basis, need), 0) + 1e-6)
    while ((over := basis @ times - need) > 0.5).any():  # rounding noise must not place a piece twice
        times[basis[int(over.argmax())] * times > 0] -= 1
    plan = [({int(sizes[i]): int(p[i]) for i in np.flatnonzero(p)}, int(n)) for p, n in zip(basis.T, times) if n]
    left = np.rint(need - basis @ times).astype(int)
    bins: list[tuple[int, Counter]] = []
    for i in range(len(sizes) - 1, -1, -1):
        size = int(sizes[i])
        for _ in range(left[i]):
            open_bins = [(space, j) for j, (space, _) in enumerate(bins) if space >= size]
            if open_bins:
                space, j = min(open_bins)
                bins[j][1][size] += 1
                bins[j] = (space - size, bins[j][1])
            else:
                bins.append((room - size, Counter({size: 1})))
    return plan + [(dict(held), 1) for _, held in bins]


def _slots(demand: DataFrame, room: int) -> DataFrame:
    """Which ranks of each size go to which sequences: the plan for ``demand``
    (``size``, ``count``; at most ``room`` rows), made in one task. Workers run
    linear algebra on one thread, where many threads next to a JVM can stall."""

    def plan(counts: pa.Table) -> pa.Table:
        held = dict(zip(counts.column("size").to_pylist(), counts.column("count").to_pylist()))
        slots, sequence, taken = [], 0, Counter()
        for pattern, times in plan_patterns(held, room):
            for size, each in pattern.items():
                slots.append((size, taken[size], taken[size] + each * times, each, sequence))
                taken[size] += each * times
            sequence += times
        return pa.table([pa.array(c, pa.int64()) for c in zip(*slots)], names=["slot_size", "low", "high", "each", "base"])

    return demand.groupBy().applyInArrow(plan, "slot_size long, low long, high long, each long, base long")


def _ranked(pieces: DataFrame) -> DataFrame:
    """Add ``rank``, counted from 0 within ``size``. A common size is ranked in
    many slices, whose counts give each slice its first rank."""
    slices = 4 * int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sliced = pieces.withColumn("slice", F.pmod(F.xxhash64("piece"), F.lit(slices)))
    before = Window.partitionBy("size").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    first = write_once(
        sliced.groupBy("size", "slice").count().select("size", "slice", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first")), "ranks"
    )
    within = F.row_number().over(Window.partitionBy("size", "slice").orderBy("piece")) - 1
    return sliced.withColumn("within", within).join(first, ["size", "slice"]).withColumn("rank", F.col("within") + F.col("first"))


def _size(length: Column, capacity: int) -> Column:
    step = F.when(length * 4 <= capacity, 1).when(length * 2 <= capacity, 2).otherwise(4)
    return F.least(F.ceil(length / (step * UNIT)) * step, F.lit(capacity // UNIT)).cast("int")


def packed(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` of 1 to
    ``capacity``, a multiple of four units. Ids count from 0 and offsets within a sequence have no gaps."""
    sized = pieces.withColumn("size", _size(F.col("length"), capacity)).withColumn("piece", F.monotonically_increasing_id())
    held = write_once(sized, "pieces")
    plan = write_once(_slots(held.groupBy("size").count(), capacity // UNIT), "plan")
    placed = _ranked(held).join(F.broadcast(plan), F.expr("size = slot_size AND rank >= low AND rank < high"))
    placed = placed.withColumn("sequence_id", F.expr("base + (rank - low) DIV each"))
    before = Window.partitionBy("sequence_id").orderBy(F.desc("length"), "piece").rowsBetween(Window.unboundedPreceding, -1)
    offset = F.coalesce(F.sum("length").over(before), F.lit(0))
    return placed.withColumn("offset", offset).select(*pieces.columns, "sequence_id", "offset")


def pack_documents(docs: DataFrame, tokenizer_path: str | None = None, with_ids: bool = False) -> DataFrame:
    """Tokenize and pack the rows of ``docs`` (``doc_id``, ``text``; others are
    ignored): one row per piece with its place in a sequence of at most
    ``CAPACITY`` ids. NULL and empty texts hold the end id alone. Rows that repeat
    an id, or have none, are packed like any other. ``tokenizer_path`` defaults to
    ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names."""
    ship_package(docs.sparkSession)
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as f:
        return packed(token_pieces(docs, f.read(), with_ids=with_ids))


def packed_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document of ``documents``, packed."""
    return pack_documents(read_table(spark, base_dir, "documents"))
