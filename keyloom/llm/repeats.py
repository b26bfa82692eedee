"""Periodic runs of words, found through string synchronising sets.

A run is a stretch that repeats with some period at least twice and cannot be
extended. For periods around ``6 * scale`` only few positions need looking at: those
whose block of ``scale`` words has the smallest hash nearby. Equal surroundings
select equal positions, so a run of that period holds two selected positions one
period apart. Pairs with the same context therefore propose all periods, but for
runs made of a much smaller period, where no position is selected. Those stretches
are known from smaller scales; two that meet propose what is missing there.
Every proposal is extended to its full run by comparing hashed blocks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyloom.llm.words import batches_by_text, mix
from keyloom.session import ship_package

#: Runs are reported from this many words on.
SHORTEST = 12
#: Periods up to here are compared directly; the first scale takes over above it.
DIRECT, FIRST_SCALE = 10, 4
#: Equal contexts are over a third of a scale apart, so so many later ones can lie within six scales.
LATER = 18
NOT_SELECTED = np.uint64(2**64 - 1)
_ODD = np.uint64(0x9E3779B97F4A7C15)

Runs = tuple[np.ndarray, np.ndarray, np.ndarray]


def _levels(words: np.ndarray, longest: int) -> list[np.ndarray]:
    """Hashes of all blocks of 1, 2, 4, ... words, up to ``longest``."""
    levels, width = [words], 1
    while 2 * width <= longest:
        below = levels[-1]
        levels.append(mix(below[:-width] * _ODD + below[width:]))
        width *= 2
    return levels


def _ahead(levels: list[np.ndarray], x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """How many words from ``x`` on equal those from ``y`` on, for ``x < y``."""
    same = np.zeros(len(x), dtype=np.int64)
    for k in range(len(levels) - 1, -1, -1):
        level = levels[k]
        inside = np.flatnonzero(y + same < len(level))
        equal = inside[level[(x + same)[inside]] == level[(y + same)[inside]]]
        same[equal] += 1 << k
    return same


def _behind(levels: list[np.ndarray], x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """How many words before ``x`` equal those before ``y``, for ``x < y``."""
    same = np.zeros(len(x), dtype=np.int64)
    for k in range(len(levels) - 1, -1, -1):
        level, width = levels[k], 1 << k
        inside = np.flatnonzero(x - same >= width)
        equal = inside[level[(x - same)[inside] - width] == level[(y - same)[inside] - width]]
        same[equal] += width
    return same


def _merged(parts: list[Runs]) -> Runs:
    """One entry per stretch, with its smallest period."""
    start, end, period = (np.concatenate(c) for c in zip(*parts))
    order = np.lexsort((period, end, start))
    start, end, period = start[order], end[order], period[order]
    first = np.ones(len(start), dtype=bool)
    first[1:] = (start[1:] != start[:-1]) | (end[1:] != end[:-1])
    return start[first], end[first], period[first]


def _short_period(words: np.ndarray, period: int) -> Runs:
    """Stretches that repeat at least twice with a given period."""
    equal = np.zeros(len(words) - period + 2, dtype=bool)
    equal[1:-1] = words[:-period] == words[period:]
    edges = np.flatnonzero(equal[1:] != equal[:-1])
    start, stop = edges[::2], edges[1::2]
    long = stop - start >= period
    return start[long], stop[long] + period, np.full(int(long.sum()), period)


def _selected(blocks: np.ndarray, runs: Runs, scale: int) -> np.ndarray:
    """The synchronising set: positions where the block, or the one a scale later,
    has the smallest hash in between. Blocks with a period of a third of
    the scale or less are left out, else a whole stretch of them would be selected."""
    start, end, period = runs
    periodic = (3 * period <= scale) & (end - start >= scale)
    edges = np.zeros(len(blocks) + 1, dtype=np.int64)
    np.add.at(edges, start[periodic], 1)
    np.add.at(edges, end[periodic] - scale + 1, -1)
    ids = np.where(np.cumsum(edges[:-1]) > 0, NOT_SELECTED, blocks)
    lowest, width = ids, 1
    while width < scale:
        lowest = np.minimum(lowest[:-width], lowest[width:])
        width *= 2
    lowest = np.minimum(lowest[:-1], lowest[1:])
    return np.flatnonzero((lowest != NOT_SELECTED) & ((lowest == ids[:-scale]) | (lowest == ids[scale:])))


def _equal_contexts(contexts: np.ndarray, at: np.ndarray, low: int, high: int) -> tuple[np.ndarray, np.ndarray]:
    """Selected positions with equal contexts, ``low`` to ``high`` words apart: ``(first, distance)``."""
    order = np.argsort(contexts, kind="stable")
    contexts, at = contexts[order], at[order]
    firsts, distances = [at[:0]], [at[:0]]
    for later in range(1, LATER + 1):
        same = np.flatnonzero(contexts[later:] == contexts[:-later])
        if not len(same):
            break
        distance = at[same + later] - at[same]
        fits = (distance >= low) & (distance <= high)
        firsts.append(at[same[fits]])
        distances.append(distance[fits])
    return np.concatenate(firsts), np.concatenate(distances)


def _meeting_stretches(levels: list[np.ndarray], runs: Runs, scale: int, low: int, high: int) -> tuple[np.ndarray, np.ndarray]:
    """Periods of runs whose halves each have one small period, such as ``abababa
    abababa``. No position is selected within a half, but the first half ends where
    a second stretch of the same small period begins, shifted. All periods that
    undo the shift are proposed as ``(first, distance)``."""
    start, end, period = runs
    long = np.flatnonzero((3 * period <= scale) & (end - start >= low))
    long = long[np.lexsort((start[long], period[long]))]
    start, end, period = start[long], end[long], period[long]
    meet = (period[1:] == period[:-1]) & (start[1:] <= end[:-1]) & (end[:-1] < start[1:] + period[1:])
    end, period = end[:-1][meet], period[:-1][meet]
    of = np.repeat(np.arange(len(end)), period)
    shift = period[of] + np.arange(len(of)) - np.repeat(np.cumsum(period) - period, period)
    fits = _ahead(levels, end[of] - shift, end[of]) >= period[of]
    of, shift = of[fits], shift[fits]
    lowest = shift + -(-(low - shift) // period[of]) * period[of]
    times = np.maximum((high - lowest) // period[of] + 1, 0)
    each = np.repeat(np.arange(len(of)), times)
    distance = lowest[each] + (np.arange(len(each)) - np.repeat(np.cumsum(times) - times, times)) * period[of][each]
    first = end[of][each] - distance
    return first[first >= 0], distance[first >= 0]


def periodic_runs(words: np.ndarray, longest: int) -> Runs:
    """``(start, end, period)`` of every run in ``words``: maximal stretches of at
    least twice their smallest period. ``words`` are 64-bit word hashes; several texts
    may follow each other if a value found nowhere else closes each one.
    ``longest`` is the length of the longest text. Memory grows with the number of words times its logarithm."""
    levels = _levels(words, longest)
    none = np.zeros(0, dtype=np.int64)
    runs = _merged([(none, none, none), *(_short_period(words, p) for p in range(1, min(DIRECT, longest // 2) + 1))])
    scale = FIRST_SCALE
    while 2 * (low := 3 * scale - 1) <= longest:
        high, level = 6 * scale - 2, scale.bit_length() - 1
        at = _selected(levels[level], runs, scale)
        proposed = [_equal_contexts(levels[level + 1][at], at, low, high), _meeting_stretches(levels, runs, scale, low, high)]
        first, period = (np.concatenate(c) for c in zip(*proposed))
        start = first - _behind(levels, first, first + period)
        end = first + period + _ahead(levels, first, first + period)
        whole = end - start >= 2 * period
        runs = _merged([runs, (start[whole], end[whole], period[whole])])
        scale *= 2
    return runs


def _runs_by_text(texts: list[list[bytes]]) -> list[Runs]:
    """The runs of each text, by start and period. Texts of like length are searched together."""
    found: list[Runs] = [(np.zeros(0, dtype=np.int64),) * 3] * len(texts)
    groups: dict[int, list[int]] = {}
    for i, words in enumerate(texts):
        if len(words) >= SHORTEST:
            groups.setdefault(len(words).bit_length(), []).append(i)
    for members in groups.values():
        sizes = np.array([len(texts[i]) + 1 for i in members])
        ends = np.cumsum(sizes)
        hashes = np.zeros(int(ends[-1]), dtype=np.uint64)
        for i, end, size in zip(members, ends, sizes):
            hashes[end - size : end - 1] = np.fromiter(map(hash, texts[i]), np.int64, size - 1).view(np.uint64)
        hashes[ends - 1] = np.arange(len(members), dtype=np.uint64) + np.uint64(1 << 63)
        start, end, period = periodic_runs(mix(hashes), int(sizes.max()) - 1)
        long = end - start >= SHORTEST
        start, end, period = start[long], end[long], period[long]
        order = np.lexsort((period, start))
        start, end, period = start[order], end[order], period[order]
        cuts = np.searchsorted(start, np.concatenate([[0], ends]))
        for k, i in enumerate(members):
            own, base = slice(cuts[k], cuts[k + 1]), ends[k] - sizes[k]
            found[i] = (start[own] - base, end[own] - base, period[own])
    return found


def _once(words: list[bytes], runs: Runs) -> bytes:
    """The words joined by spaces, without those a run repeats after its first period."""
    start, end, period = runs
    if len(start):
        edges = np.zeros(len(words) + 1, dtype=np.int64)
        np.add.at(edges, start + period, 1)
        np.add.at(edges, end, -1)
        words = [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0)]
    return b" ".join(words)


def collapsed_repeats(docs: DataFrame) -> DataFrame:
    """``(doc_id, runs, collapsed)`` per row of ``docs`` (``doc_id``, ``text``; others
    are ignored). ``runs`` lists ``(start, length, period)`` in words, by start and
    then period, of every run of at least ``SHORTEST`` words; words are separated by
    ASCII white space. ``collapsed`` is the text with each run cut to its first
    period. NULL and empty texts have no runs and collapse to the empty text;
    repeated rows, and rows without an id, are treated like any other."""
    ship_package(docs.sparkSession)
    run = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])

    def collapse(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in batches_by_text(batches):
            split = [t.split() for t in texts]
            found = _runs_by_text(split)
            start, end, period = (np.concatenate(c) for c in zip(*found))
            offsets = np.concatenate([[0], np.cumsum([len(r[0]) for r in found])])
            spans = pa.StructArray.from_arrays([pa.array(c) for c in (start, end - start, period)], fields=list(run))
            columns = [
                batch.column("doc_id").cast(pa.int64()),
                pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), spans),
                pa.array(map(_once, split, found), pa.binary()).cast(pa.string()),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "runs", "collapsed"])

    return docs.select("doc_id", "text").mapInArrow(
        collapse, "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    )


def repeat_report(docs: DataFrame) -> DataFrame:
    """How repetitive each document is: its number of runs, the longest one (of
    equals the first, then that of the smallest period; NULLs without a run) and
    checksums of all runs and of the collapsed text."""
    line = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    found = collapsed_repeats(docs).withColumn("longest", longest)
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.start")).alias("start"),
        F.col("longest.length").alias("length"),
        (-F.col("longest.period")).alias("period"),
        F.expr("1000 * longest.length DIV -longest.period").alias("exponent_milli"),
        F.sha2(F.concat_ws("", F.transform(line, lambda x: F.concat(x, F.lit("\n")))), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
