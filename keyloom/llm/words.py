"""Vectorised word hashing: whole Arrow batches of text, no Python loop per word.

A word is a run of bytes other than ``breaks`` (ASCII white space by default),
with A-Z lower-cased. Its 64-bit hash comes from
prefix sums over the batch's bytes, so the cost per byte is a few numpy steps.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

WINDOW = 1 << 20
_ODD = 0x9E3779B97F4A7C15
_INVERSE = pow(_ODD, -1, 1 << 64)
#: Bytes that separate words: ASCII white space, or everything that is no letter or digit.
WHITE_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_BYTE_VALUES = np.random.default_rng(20240427).integers(1, 1 << 63, 256, dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits (multiply and shift finaliser)."""
    x = x ^ (x >> np.uint64(31))
    x = x * np.uint64(0x7FB5D329728EA185)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, dtype=np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


_UP, _DOWN = _powers(_ODD, WINDOW + 1), _powers(_INVERSE, WINDOW + 1)


def _window_hashes(data: np.ndarray, breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start positions and hashes of the words in ``data``."""
    n = len(data)
    up, down = (_UP, _DOWN) if n <= WINDOW else (_powers(_ODD, n + 1), _powers(_INVERSE, n + 1))
    inside = np.empty(n + 2, dtype=bool)
    inside[0] = inside[-1] = False
    np.logical_not(breaks[data], out=inside[1:-1])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[data] * up[:n], dtype=np.uint64, out=sums[1:])
    raw = (sums[ends] - sums[starts]) * down[starts]
    return starts, mix(raw + (ends - starts).astype(np.uint64))


def word_hashes(texts: list[bytes], breaks: np.ndarray = WHITE_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of ``texts`` in order, and per text the position of
    its first word (one more entry closes the last text)."""
    data = np.frombuffer((b"\n".join(texts) + b"\n").lower(), dtype=np.uint8)
    bounds = np.cumsum([0, *(len(t) + 1 for t in texts)])
    starts, hashes, at = [], [], 0
    while at < len(data):
        end = min(at + WINDOW, len(data))
        if end < len(data):  # cut between words, however long these are
            back = np.flatnonzero(breaks[data[at:end]])
            while not len(back):
                at_end, end = end, min(end + WINDOW, len(data))
                back = np.flatnonzero(breaks[data[at_end:end]]) + (at_end - at)
            end = at + int(back[-1]) + 1
        s, h = _window_hashes(data[at:end], breaks)
        starts.append(s + at)
        hashes.append(h)
        at = end
    where = np.concatenate(starts) if starts else np.empty(0, dtype=np.int64)
    return (np.concatenate(hashes) if hashes else np.empty(0, dtype=np.uint64)), np.searchsorted(where, bounds)


def text_groups(column: pa.Array | pa.ChunkedArray, most_bytes: int = WINDOW) -> Iterator[tuple[int, int, list[bytes]]]:
    """Cut a string column into runs ``(start, stop, texts)`` of about
    ``most_bytes``; NULL counts as the empty text. Keeps memory flat in batches
    of very long texts."""
    texts, start, size = [], 0, 0
    for i, value in enumerate(column.cast(pa.large_binary())):
        text = value.as_py() or b""
        if texts and size + len(text) > most_bytes:
            yield start, i, texts
            texts, start, size = [], i, 0
        texts.append(text)
        size += len(text)
    if texts:
        yield start, start + len(texts), texts


def shingle_hashes(words: np.ndarray, k: int) -> np.ndarray:
    """Hash of every run of ``k`` consecutive words; a shorter text gives one
    hash of all its words, an empty one none."""
    n = len(words)
    if not n:
        return words
    width = min(k, n)
    total = np.full(n - width + 1, width, dtype=np.uint64)
    for i in range(width):
        total = mix(total * np.uint64(_ODD) + words[i : n - width + 1 + i])
    return total


def batches_by_text(batches: Iterable[pa.RecordBatch], text: str = "text") -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Slices of the batches with their texts as bytes, sized by text length."""
    for batch in batches:
        for start, stop, texts in text_groups(batch.column(text)):
            yield batch.slice(start, stop - start), texts
