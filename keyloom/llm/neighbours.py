"""Approximate nearest neighbours through randomly rotated one-bit codes.

Every vector is kept as the signs of its randomly rotated offset from a centre: one
bit per component, with two numbers that correct for length and rounding. Signs
and numbers give an estimate of any inner product, and a bound for its error.
Queries are compared with all codes in blocks. Only vectors whose estimate could
still reach a query's best few are compared exactly.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyloom.session import read_table, run_dir, ship_package, write_once

#: Rows that set the centre and a first lower limit for every query.
SAMPLED = 8192
#: Queries compared with all codes in one pass, and codes compared at once.
QUERIES_PER_PASS, CODES = 4096, 1024
#: Widths of the error's spread that a bound allows for: an estimate is further off in under 1% of cases.
SPREADS = 2.5


def _matrix(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.float64).reshape(len(column), -1)


def _by_size(batches: Iterable[pa.RecordBatch], most: int = CODES) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Slices of the batches whose vectors have equally many components."""
    for whole in batches:
        for batch in (whole.slice(at, most) for at in range(0, whole.num_rows, most)):
            sizes = batch.column("size").to_numpy()
            for size in np.unique(sizes):
                yield int(size), batch.filter(pa.array(sizes == size))


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """``(vec_id, size, v)``: vectors as bytes of doubles. NULL and zero vectors and
    those with NULL or non-finite components are left out, and so are rows without an
    id. Of rows that repeat an id, the smallest vector counts."""

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for vec_id, value in zip(batch.column("vec_id"), batch.column("embedding")):
                x = value.values.to_numpy(zero_copy_only=False).astype(np.float64) if value.is_valid else np.empty(0)
                if x.any() and np.isfinite(x).all():
                    rows.append((vec_id.as_py(), len(x), x.tobytes()))
            if rows:
                kinds = (pa.int64(), pa.int32(), pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=["vec_id", "size", "v"])

    rows = vectors.where("vec_id IS NOT NULL").select(F.col("vec_id").cast("long"), "embedding")
    read_rows = rows.mapInArrow(read, "vec_id long, size int, v binary")
    return read_rows.groupBy("vec_id").agg(F.min(F.struct("size", "v")).alias("r")).select("vec_id", "r.*")


class Rotations:
    """A random rotation and a centre for each number of components."""

    def __init__(self, sample: dict[int, np.ndarray]):
        self.sample = sample
        self.made: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def of(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        if size not in self.made:
            turn, _ = np.linalg.qr(np.random.default_rng(size).standard_normal((size, size)))
            rows = self.sample.get(size)
            self.made[size] = turn, np.zeros(size) if rows is None else rows.mean(axis=0)
        return self.made[size]

    def __getstate__(self) -> dict:
        return {"sample": self.sample, "made": {}}


def _coded(units: DataFrame, rotations) -> DataFrame:
    """Add ``signs``, the packed bits of the rotated offset from the centre, its length
    ``radius``, and ``fit``, the inner product of the offset's direction with its signs."""

    def code(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for size, batch in _by_size(batches):
            turn, centre = rotations.value.of(size)
            offsets = (_matrix(batch.column("v")) - centre) @ turn
            radius = np.sqrt((offsets * offsets).sum(axis=1))
            fit = np.where(radius > 0, np.abs(offsets).sum(axis=1) / np.where(radius > 0, radius, 1) / np.sqrt(size), 1)
            signs = [row.tobytes() for row in np.packbits(offsets > 0, axis=1)]
            columns = [*batch.columns, pa.array(signs, pa.binary()), pa.array(radius), pa.array(fit)]
            yield pa.RecordBatch.from_arrays(columns, names=["vec_id", "size", "v", "signs", "radius", "fit"])

    return units.mapInArrow(code, "vec_id long, size int, v binary, signs binary, radius double, fit double")


def _with_limits(queries: DataFrame, rotations, most: int) -> DataFrame:
    """Add ``limit``: the inner product of a query with its last neighbour wanted, were
    the sample all there is. One more is passed over, as the query may be in the sample."""

    def limit(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for size, batch in _by_size(batches):
            rows = rotations.value.sample.get(size, np.empty((0, size)))
            limits = np.full(batch.num_rows, -np.inf)
            if len(rows) > most:
                products = _matrix(batch.column("v")) @ rows.T
                limits = np.partition(products, -most - 1, axis=1)[:, -most - 1] - 1e-9 * np.abs(products).max(axis=1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(limits)], names=["vec_id", "size", "v", "limit"])

    return queries.mapInArrow(limit, "vec_id long, size int, v binary, limit double")


class QueryBlock:
    """Queries of equally many components, rotated, with the best found so far."""

    def __init__(self, rows: list[tuple[int, bytes, float]], turn: np.ndarray, centre: np.ndarray, most: int):
        self.ids = np.array([r[0] for r in rows])
        self.vectors = np.frombuffer(b"".join(r[1] for r in rows), np.float64).reshape(len(rows), -1)
        self.limits = np.array([r[2] for r in rows])
        self.size, self.most = self.vectors.shape[1], most
        self.turned = np.ascontiguousarray((self.vectors @ turn).T, dtype=np.float32)
        self.centred = self.vectors @ centre
        self.lengths = np.sqrt((self.vectors * self.vectors).sum(axis=1))
        self.heaps: list[list[tuple[float, int]]] = [[] for _ in rows]

    def compare(self, batch: pa.RecordBatch) -> None:
        """Estimate all inner products with a batch of codes, and compute those that may count."""
        packed = np.frombuffer(b"".join(batch.column("signs").to_pylist()), np.uint8).reshape(batch.num_rows, -1)
        signs = np.unpackbits(packed, axis=1, count=self.size).astype(np.float32) * 2 - 1
        radius, fit = batch.column("radius").to_numpy(), batch.column("fit").to_numpy()
        scale = (radius / fit / np.sqrt(self.size)).astype(np.float32)
        error = radius * np.sqrt(np.maximum(1 - fit * fit, 0) / max(self.size - 1, 1)) / fit * SPREADS
        # An estimate counts if it, with its error, reaches the limit of the query.
        best = (signs @ self.turned) * scale[:, None] + np.outer(error + 1e-6 * radius, self.lengths).astype(np.float32)
        near, query = np.nonzero(best >= (self.limits - self.centred - 1e-6 * self.lengths).astype(np.float32))
        ids, vectors = batch.column("vec_id").to_numpy(), _matrix(batch.column("v"))
        for at in range(0, len(near), 1 << 16):
            x, q = near[at : at + (1 << 16)], query[at : at + (1 << 16)]
            products = (vectors[x] * self.vectors[q]).sum(axis=1)
            counts = np.flatnonzero((products >= self.limits[q]) & (ids[x] != self.ids[q]))
            for place, product, vec_id in zip(q[counts].tolist(), products[counts].tolist(), ids[x[counts]].tolist()):
                heap = self.heaps[place]
                if len(heap) < self.most:
                    heapq.heappush(heap, (product, -vec_id))
                else:
                    heapq.heappushpop(heap, (product, -vec_id))
                if len(heap) == self.most:
                    self.limits[place] = max(self.limits[place], heap[0][0])


def _search(codes: DataFrame, queries, rotations, most: int) -> DataFrame:
    """``(query_id, vec_id, score)``: what each task found for the broadcast queries."""

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = {size: QueryBlock(rows, *rotations.value.of(size), most) for size, rows in queries.value.items()}
        for size, batch in _by_size(batches):
            if size in blocks:
                blocks[size].compare(batch)
        found = [(int(q), -vec_id, score) for b in blocks.values() for q, heap in zip(b.ids, b.heaps) for score, vec_id in heap]
        if found:
            kinds = (pa.int64(), pa.int64(), pa.float64())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*found), kinds)], names=["query_id", "vec_id", "score"])

    return codes.mapInArrow(search, "query_id long, vec_id long, score double")


def nearest_vectors(vectors: DataFrame, is_query: str, most: int = 20) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: for every row of ``vectors`` (``vec_id``,
    ``embedding``) that fits the SQL condition ``is_query`` on ``vec_id``, the ``most``
    other vectors with the largest inner product, in double precision; equal ones go
    by ascending id. All if there are fewer.

    A vector is missed only where its estimate is further off than the bound allows.
    Vectors that are NULL, zero or hold NULL or non-finite components take no
    part, nor do rows without an id; rows that repeat an id are one vector. Vectors
    are compared with those of as many components."""
    spark = vectors.sparkSession
    ship_package(spark)
    units = write_once(usable_vectors(vectors), "vectors")
    sample: dict[int, list[bytes]] = {}
    for row in units.select("size", "v", F.xxhash64("vec_id").alias("place"), "vec_id").orderBy("place", "vec_id").limit(SAMPLED).collect():
        sample.setdefault(row["size"], []).append(bytes(row["v"]))
    rotations = spark.sparkContext.broadcast(
        Rotations({size: np.frombuffer(b"".join(rows), np.float64).reshape(len(rows), -1) for size, rows in sample.items()})
    )
    # Of equal vectors, only the smallest ids can be among the best of any query.
    equal = Window.partitionBy("size", "v").orderBy("vec_id")
    first = units.withColumn("copy", F.row_number().over(equal)).where(F.col("copy") <= most + 1).drop("copy")
    codes = write_once(_coded(first, rotations), "codes")
    waiting = write_once(_with_limits(units.where(is_query), rotations, most), "queries").toLocalIterator()
    schema = "query_id long, vec_id long, score double"
    out = run_dir(spark, "neighbours")
    spark.createDataFrame([], schema).write.parquet(f"{out}/pass=0")
    number = 0
    while block := list(islice(waiting, QUERIES_PER_PASS)):
        number += 1
        asked: dict[int, list[tuple[int, bytes, float]]] = {}
        for row in block:
            asked.setdefault(row["size"], []).append((row["vec_id"], bytes(row["v"]), row["limit"]))
        queries = spark.sparkContext.broadcast(asked)
        _search(codes, queries, rotations, most).write.parquet(f"{out}/pass={number}")
        queries.unpersist()
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    found = spark.read.schema(schema).parquet(f"{out}/*")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 nearest neighbours of one in twenty rows of ``embeddings``, among all rows."""
    return nearest_vectors(read_table(spark, base_dir, "embeddings"), "vec_id % 20 = 0")
