"""Byte-level BPE encoding and decoding with numpy.

Pieces of text are encoded many at a time: pieces of similar length form the rows
of a padded matrix, and each round merges the leftmost pair of least rank in every
row, looks up the two pairs this creates in a hash table, closes the gap and drops
the rows that are done. Pieces seen before come from a cache.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from keyloom.llm.words import batches_by_text
from keyloom.session import read_table, ship_package

#: The split pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The same with Unicode's White_Space spelled out, since ``regex`` counts U+001C to U+001F as white space too.
_WHITE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_SPLIT = PATTERN.replace(r"[^\s\p", rf"[^{_WHITE}\p").replace(r"\s", f"[{_WHITE}]").replace(r"\S", f"[^{_WHITE}]")
#: A space before something else than white space always starts a piece.
_SPACE_BEFORE_WORD = re.compile(r" (?=\S)")
NONE = np.int64(1 << 40)
LONGEST_ROW = 256
CACHED = 800_000


def read_ranks(lines: bytes) -> dict[bytes, int]:
    """Token bytes and their ranks, which are also their ids."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines.splitlines())}


class PairTable:
    """Hash table from a pair of ids to the id of their merge (linear probing)."""

    def __init__(self, ranks: dict[bytes, int]):
        found = {}
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    found[left << 20 | right] = rank
        keys = np.fromiter(found, np.int64, len(found))
        values = np.fromiter(found.values(), np.int64, len(found))
        self.bits = max(4, (4 * len(keys)).bit_length())
        self.keys = np.full(1 << self.bits, -1, dtype=np.int64)
        self.values = np.full(1 << self.bits, NONE)
        slots = self._slot(keys)
        while len(keys):
            free = self.keys[slots] < 0
            self.keys[slots[free]] = keys[free]
            won = self.keys[slots] == keys
            self.values[slots[won]] = values[won]
            keys, values, slots = keys[~won], values[~won], (slots[~won] + 1) & (len(self.keys) - 1)

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)).astype(np.int64)

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Ids of the merges, ``NONE`` where a pair doesn't merge or an id is -1."""
        keys = np.where((left < 0) | (right < 0), -2, left << 20 | right)
        slots = self._slot(keys)
        out = np.full(keys.shape, NONE)
        todo = np.flatnonzero(keys >= 0)
        while len(todo):
            held = self.keys[slots[todo]]
            hit = held == keys[todo]
            out[todo[hit]] = self.values[slots[todo[hit]]]
            todo = todo[~hit & (held >= 0)]
            slots[todo] = (slots[todo] + 1) & (len(self.keys) - 1)
        return out


class BytePairEncoder:
    def __init__(self, lines: bytes):
        import regex

        self.ranks = read_ranks(lines)
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.pairs = PairTable(self.ranks)
        self.single = np.array([self.ranks[bytes([b])] for b in range(256)], dtype=np.int64)
        self.split = regex.compile(_SPLIT)
        self.pieces: dict[bytes, bytes] = {}
        self.chunks: dict[str, bytes] = {}

    def _merge_rows(self, pieces: list[bytes]) -> Iterator[tuple[bytes, bytes]]:
        """Encode pieces of similar length together."""
        lengths = np.array([len(p) for p in pieces])
        width = int(lengths.max())
        data = np.frombuffer(b"".join(p.ljust(width, b"\0") for p in pieces), np.uint8).reshape(len(pieces), width)
        ids = np.where(np.arange(width) < lengths[:, None], self.single[data], -1)
        ranks = self.pairs.merged(ids[:, :-1].ravel(), ids[:, 1:].ravel()).reshape(len(pieces), width - 1)
        rows = np.arange(len(pieces))
        while len(rows):
            at = ranks.argmin(axis=1) if ranks.shape[1] else np.zeros(len(rows), np.int64)
            best = ranks[np.arange(len(rows)), at] if ranks.shape[1] else np.full(len(rows), NONE)
            done = best == NONE
            if done.any():
                left = ids[done]
                flat, ends = left[left >= 0].astype("<u4").tobytes(), 4 * np.cumsum((left >= 0).sum(axis=1))
                for row, start, end in zip(rows[done].tolist(), [0, *ends.tolist()], ends.tolist()):
                    yield pieces[row], flat[start:end]
            rows, ids, ranks, at, best = rows[~done], ids[~done], ranks[~done], at[~done], best[~done]
            if not len(rows):
                return
            line, width = np.arange(len(rows)), ids.shape[1] - 1
            ids[line, at] = best
            keep = np.arange(width)
            ids = np.take_along_axis(ids, keep + (keep > at[:, None]), axis=1)
            ranks = np.take_along_axis(ranks, keep[:-1] + (keep[:-1] >= at[:, None]), axis=1)
            before = at > 0
            ranks[line[before], at[before] - 1] = self.pairs.merged(ids[line[before], at[before] - 1], best[before])
            after = at < width - 1
            ranks[line[after], at[after]] = self.pairs.merged(best[after], ids[line[after], at[after] + 1])

    def _merge_long(self, piece: bytes) -> bytes:
        """The same merges for one very long piece, in order from a heap."""
        ids = [int(self.single[b]) for b in piece]
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        join = lambda i: self.ranks.get(self.tokens[ids[i]] + self.tokens[ids[after[i]]]) if after[i] < len(ids) else None
        heap = [(rank, i) for i in range(len(ids)) if (rank := join(i)) is not None]
        heapq.heapify(heap)
        while heap:
            rank, i = heapq.heappop(heap)
            if ids[i] < 0 or join(i) != rank:
                continue
            gone = after[i]
            ids[i], ids[gone], after[i] = rank, -1, after[gone]
            if after[i] < len(ids):
                before[after[i]] = i
            for j in (before[i], i):
                if j >= 0 and (rank := join(j)) is not None:
                    heapq.heappush(heap, (rank, j))
        return np.array([i for i in ids if i >= 0], dtype="<u4").tobytes()

    def _learn(self, chunks: list[str]) -> None:
        """Encode chunks of text that are not in the cache."""
        if len(self.chunks) + len(chunks) > CACHED:
            self.chunks, self.pieces = {}, {}
        parts = [[p.encode() for p in self.split.findall(c)] for c in chunks]
        new: dict[int, list[bytes]] = {}
        for piece in set().union(*parts).difference(self.pieces):
            if (rank := self.ranks.get(piece)) is not None:
                self.pieces[piece] = rank.to_bytes(4, "little")
            elif len(piece) > LONGEST_ROW:
                self.pieces[piece] = self._merge_long(piece)
            else:
                new.setdefault(len(piece) if len(piece) < 16 else 16 * (len(piece) // 16), []).append(piece)
        for group in new.values():
            for i in range(0, len(group), 20_000):
                self.pieces.update(self._merge_rows(group[i : i + 20_000]))
        for chunk, own in zip(chunks, parts):
            self.chunks[chunk] = b"".join(map(self.pieces.__getitem__, own))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of every text as little-endian unsigned 32-bit integers."""
        cut = []
        for text in texts:
            first, *rest = _SPACE_BEFORE_WORD.split(text)
            cut.append([first, *map(" ".__add__, rest)])
        every = set().union(*cut)
        new = every.difference(self.chunks)
        if len(self.chunks) + len(new) > CACHED:
            self.chunks, self.pieces, new = {}, {}, every
        self._learn(list(new))
        return [b"".join(map(self.chunks.__getitem__, chunks)) for chunks in cut]

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(maxsize=1)
def shared_encoder(lines: bytes) -> BytePairEncoder:
    """The process's encoder: a worker that runs several tasks keeps the pieces it knows."""
    return BytePairEncoder(lines)


def encoded(docs: DataFrame, ranks_path: str | None = None, with_ids: bool = False) -> DataFrame:
    """``(doc_id, n_tokens, ids_sha256, decoded_sha256)`` per row of ``docs``: the
    number of ids of its text, and checksums of the ids and of the bytes they
    decode to. ``with_ids`` adds the ids as little-endian unsigned 32-bit bytes.
    NULL counts as the empty text, which has no ids. ``ranks_path`` defaults to
    ``byte_bpe_multi_50k.tiktoken`` in the folder that TOKENIZER_DIR names."""
    spark = docs.sparkSession
    ship_package(spark)
    with open(ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as f:
        lines = spark.sparkContext.broadcast(f.read())
    names = ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256", *["ids"] * with_ids]

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(lines.value)
        for batch, texts in batches_by_text(batches):
            ids = encoder.encode([t.decode("utf-8", "replace") for t in texts])
            columns = [
                batch.column("doc_id").cast(pa.int64()),
                pa.array([len(x) // 4 for x in ids], pa.int64()),
                pa.array([hashlib.sha256(x).hexdigest() for x in ids], pa.string()),
                pa.array([hashlib.sha256(encoder.decode(x)).hexdigest() for x in ids], pa.string()),
                *[pa.array(ids, pa.binary())] * with_ids,
            ]
            yield pa.RecordBatch.from_arrays(columns, names=names)

    return docs.select("doc_id", "text").mapInArrow(
        encode, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string" + ", ids binary" * with_ids
    )


def encoded_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document of ``documents``, encoded and decoded again."""
    return encoded(read_table(spark, base_dir, "documents"))
