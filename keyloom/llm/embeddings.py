"""Near-duplicate vectors by NN-descent.

Vectors that link with a common leader are put into its ball first, so a large group
of near copies takes few places in the neighbour graph. Leaders and single
vectors start with the best neighbours found among vectors on the same side of
random planes. Then the neighbours of a vector are compared with each other, and each
keeps its best; only pairs with a new neighbour are compared again. A list full of
close neighbours gets longer. Rounds end when they hardly find close pairs. An
audit then compares a sample with all others, and longer lists follow if
links were missing. Last, the vectors of balls that may touch are compared in blocks.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from keyloom.operators.graph import connected_components
from keyloom.session import read_table, run_dir, ship_package, write_once

#: Most vectors compared with each other at once, and how often random planes deal them out.
CHUNK, BALL_TABLES, GRAPH_TABLES = 1024, 4, 8
NEIGHBOURS = 6
#: Rounds end when they add a smaller share to the close pairs.
ADDED = 0.005
#: Vectors in the first block of an audit, in later ones and in all; and how many with a link are enough.
AUDITED, AUDITED_MORE, AUDITED_MOST, LINKED = 256, 1024, 4096, 300
RECALL = 0.99


def _matrix(column: pa.Array | pa.ChunkedArray, kind: type = np.float64) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(len(column), -1)


def unit_vectors(vectors: DataFrame) -> DataFrame:
    """``(vec_id, size, v)``: unit vectors as bytes of doubles. Leaves out what has
    no direction: NULL or zero vectors, NULL or non-finite components. Of rows that
    repeat an id, the smallest vector counts."""

    def norm(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for vec_id, value in zip(batch.column("vec_id"), batch.column("embedding")):
                x = value.values.to_numpy(zero_copy_only=False).astype(np.float64) if value.is_valid else np.empty(0)
                top = np.abs(x).max(initial=0)
                if 0 < top < np.inf and np.isfinite(x).all():
                    x = x / top
                    rows.append((vec_id.as_py(), len(x), (x / np.sqrt(x @ x)).tobytes()))
            if rows:
                kinds = (pa.int64(), pa.int32(), pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=["vec_id", "size", "v"])

    rows = vectors.where("vec_id IS NOT NULL").select(F.col("vec_id").cast("long"), "embedding")
    return rows.mapInArrow(norm, "vec_id long, size int, v binary").groupBy("vec_id").agg(F.min(F.struct("size", "v")).alias("r")).select("vec_id", "r.*")


def _dealt(vectors: DataFrame, extra: str, tables: int, bits: int, seed: int, kind: type = np.float64) -> DataFrame:
    """Deal out vectors ``tables`` times, by the sides of ``bits`` random planes they lie on
    (``code``). Of each deal, ``chunk`` holds at most ``CHUNK`` vectors, next to each
    other along one more direction. ``extra`` is a further double to keep."""

    def deal(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("size").to_numpy()
            for size in np.unique(sizes):
                own = batch.filter(pa.array(sizes == size))
                x = _matrix(own.column("v"))
                planes = np.random.default_rng([seed, int(size)]).standard_normal((int(size), tables * (bits + 1)))
                sides = (x @ planes).reshape(own.num_rows, tables, bits + 1)
                codes = (sides[:, :, :bits] > 0) @ (1 << np.arange(bits)) + (int(size) << 32)
                v = pa.array([row.tobytes() for row in x.astype(kind)], pa.binary())
                for table in range(tables):
                    columns = [own.column("vec_id"), v, own.column(extra), np.full(own.num_rows, table), codes[:, table], sides[:, table, bits]]
                    yield pa.RecordBatch.from_arrays([pa.array(c) if isinstance(c, np.ndarray) else c for c in columns], names=["vec_id", "v", extra, "table", "code", "place"])

    dealt = vectors.select("vec_id", "size", "v", extra).mapInArrow(deal, f"vec_id long, v binary, {extra} double, table long, code long, place double")
    line = Window.partitionBy("table", "code").orderBy("place", "vec_id")
    return dealt.withColumn("chunk", F.floor((F.row_number().over(line) - 1) / CHUNK)).drop("place")


def _balls(units: DataFrame, threshold: float, bits: int) -> DataFrame:
    """``(vec_id, leader, cosine)`` of the vectors that link with a leader. A leader is in no other ball."""

    def cover(chunk: pa.Table) -> pa.Table:
        leads = chunk.column("leads").to_numpy() > 0
        order = np.lexsort((chunk.column("vec_id").to_numpy(), ~leads))
        ids, leads, x = chunk.column("vec_id").to_numpy()[order], leads[order], _matrix(chunk.column("v"))[order]
        close, free = x @ x.T, ~leads
        rows = []
        for i in range(len(ids)):
            if leads[i] or free[i]:
                free[i] = False
                own = np.flatnonzero(free & (close[i] >= threshold + 1e-12))
                free[own] = False
                rows += zip(ids[own].tolist(), [int(ids[i])] * len(own), close[i, own].tolist())
        columns = list(zip(*rows)) or [(), (), ()]
        return pa.table([pa.array(c, k) for c, k in zip(columns, (pa.int64(), pa.int64(), pa.float64()))], names=["vec_id", "leader", "cosine"])

    schema = "vec_id long, leader long, cosine double"
    members = units.sparkSession.createDataFrame([], schema)
    for table in range(BALL_TABLES):
        leaders = members.select(F.col("leader").alias("vec_id"), F.lit(1.0).alias("leads")).distinct()
        free = units.join(members.select("vec_id"), "vec_id", "left_anti").join(leaders, "vec_id", "left").fillna(0.0, "leads")
        found = _dealt(free, "leads", 1, bits, table).groupBy("table", "code", "chunk").applyInArrow(cover, schema)
        members = members.unionByName(write_once(found, "ball"))
    return members


def _both_ways(pairs: DataFrame) -> DataFrame:
    return pairs.unionByName(pairs.withColumns({"a": F.col("b"), "b": F.col("a")}))


PAIRS = "a long, b long, cosine double, close boolean"


def _best_pairs(ids: np.ndarray, x: np.ndarray, radius: np.ndarray, angle: float, new: np.ndarray | None = None) -> list[np.ndarray]:
    """``(a, b, cosine, close)``: each vector's best few others, and all pairs whose balls are
    close enough for a link between them. With ``new``, only pairs with a new vector."""
    cosines = (x @ x.T).astype(np.float64)
    np.fill_diagonal(cosines, -2)
    close = cosines >= math.cos(angle) - 1e-5
    wide = np.flatnonzero(radius)  # only balls reach further
    close[wide] = cosines[wide] >= np.cos(np.minimum(angle + radius[wide, None] + radius, math.pi)) - 1e-5
    close |= close.T
    np.fill_diagonal(close, False)
    if new is not None:
        known = ~(new[:, None] | new)
        cosines[known], close[known] = -2, False
    keep = close.copy()
    few = min(NEIGHBOURS // 2, len(ids) - 1)
    np.put_along_axis(keep, np.argpartition(-cosines, few - 1, axis=1)[:, :few], True, axis=1)
    p, q = np.nonzero(np.triu((keep | keep.T) & (cosines > -2), 1))
    return [np.minimum(ids[p], ids[q]), np.maximum(ids[p], ids[q]), cosines[p, q], close[p, q]]


def _first_pairs(nodes: DataFrame, angle: float, bits: int, seed: int) -> DataFrame:
    """Pairs of vectors that random planes deal into one chunk."""

    def compare(chunk: pa.Table) -> pa.Table:
        columns = [np.empty(0, k) for k in (np.int64, np.int64, np.float64, bool)]
        if chunk.num_rows > 1:
            columns = _best_pairs(chunk.column("vec_id").to_numpy(), _matrix(chunk.column("v"), np.float32), chunk.column("radius").to_numpy(), angle)
        return pa.table([pa.array(c) for c in columns], names=["a", "b", "cosine", "close"])

    return _dealt(nodes, "radius", GRAPH_TABLES, bits, seed, np.float32).groupBy("table", "code", "chunk").applyInArrow(compare, PAIRS)


def _local_joins(graph: DataFrame, nodes: DataFrame, angle: float) -> DataFrame:
    """Compare the neighbours of every vector with each other, where one of them is new."""

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for near in batch.column("near"):
                rows = near.values
                x = _matrix(rows.field("v")).astype(np.float32)
                found.append(_best_pairs(rows.field("b").to_numpy(), x, rows.field("radius").to_numpy(), angle, rows.field("new").to_numpy(zero_copy_only=False)))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], names=["a", "b", "cosine", "close"])

    ends = nodes.select(F.col("vec_id").alias("b"), "v", "radius")
    lists = graph.join(ends, "b").groupBy("a").agg(F.collect_list(F.struct("b", "v", "radius", "new")).alias("near"), F.max("new").alias("new"))
    return lists.where("new AND size(near) > 1").select("near").mapInArrow(compare, PAIRS)


def _links_of(sample: list[Row], nodes: DataFrame, floor: float) -> DataFrame:
    """``(asked, a, b, cosine)``: all pairs of at least ``floor`` of the sampled vectors with any other."""
    shared = nodes.sparkSession.sparkContext.broadcast([(r["vec_id"], r["size"], bytes(r["v"])) for r in sample])

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked = {}
        for vec_id, size, v in shared.value:
            asked.setdefault(size, []).append((vec_id, v))
        asked = {size: (np.array([i for i, _ in own]), np.frombuffer(b"".join(v for _, v in own), np.float64).reshape(len(own), -1)) for size, own in asked.items()}
        for batch in (whole.slice(at, 1024) for whole in batches for at in range(0, whole.num_rows, 1024)):
            sizes = batch.column("size").to_numpy()
            for size in np.unique(sizes):
                if size not in asked:
                    continue
                own = batch.filter(pa.array(sizes == size))
                ids, vectors = asked[size]
                cosines = _matrix(own.column("v")) @ vectors.T
                x, y = np.nonzero(cosines >= floor)
                a, b = own.column("vec_id").to_numpy()[x], ids[y]
                other = a != b
                columns = [b[other], np.minimum(a, b)[other], np.maximum(a, b)[other], cosines[x, y][other]]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["asked", "a", "b", "cosine"])

    return nodes.mapInArrow(compare, "asked long, a long, b long, cosine double")


def _audit(nodes: DataFrame, links: DataFrame, floor: float, number: int) -> tuple[DataFrame, bool]:
    """All links of sampled vectors, and whether ``links`` with them are complete enough.

    Blocks of vectors are asked until ``LINKED`` of them have a link or ``AUDITED_MOST``
    were asked. Both the share of missing links and its mean over the vectors count, so
    that neither large groups nor lone pairs hide the other. Each ``number`` draws
    its own sample, as the links of an earlier one are known."""
    spark, folder = nodes.sparkSession, run_dir(nodes.sparkSession, "audit")
    n, asked, block, sums = nodes.count(), 0.0, AUDITED, np.zeros(4)
    place = F.pmod(F.xxhash64(F.lit(number), "vec_id"), F.lit(1 << 40)) / float(1 << 40)
    while asked < min(1.0, AUDITED_MOST / max(n, 1)) and sums[0] < LINKED:
        until = min(1.0, asked + block / max(n, 1))
        found = _links_of(nodes.where((place >= asked) & (place < until)).collect(), nodes, floor)
        path = f"{folder}/from={asked:.12f}"
        found.write.parquet(path)
        known = spark.read.schema(found.schema).parquet(path).join(links.select("a", "b", F.lit(1).alias("known")), ["a", "b"], "left")
        each = known.groupBy("asked").agg(F.count("*").alias("all"), F.count(F.when(F.col("known").isNull(), 1)).alias("missed"))
        sums += [x or 0 for x in each.agg(F.count("*"), F.sum("all"), F.sum("missed"), F.sum(F.col("missed") / F.col("all"))).first()]
        asked, block = until, AUDITED_MORE
    linked, total, missed, shares = sums
    truth = spark.read.schema(found.schema).parquet(f"{folder}/*").select("a", "b", "cosine").dropDuplicates(["a", "b"])
    return truth, asked == 1 or (missed <= (1 - RECALL) * total and shares <= (1 - RECALL) * linked)


def _neighbour_graph(nodes: DataFrame, threshold: float, bits: int) -> DataFrame:
    """``(a, b)``: pairs of ``nodes`` close enough for a link between their balls."""
    angle, width, seed = math.acos(threshold), NEIGHBOURS, BALL_TABLES
    graph = nodes.sparkSession.createDataFrame([], PAIRS)
    while True:
        found, before = _first_pairs(nodes, angle, bits, seed), None
        while True:
            known = graph.withColumn("new", F.lit(False)).unionByName(found.withColumn("new", F.lit(True)))
            pairs = known.groupBy("a", "b").agg(F.max("cosine").alias("cosine"), F.max("close").alias("close"), F.min("new").alias("new"))
            near = Window.partitionBy("a")
            ranked = _both_ways(pairs).withColumn("rank", F.row_number().over(near.orderBy(F.desc("cosine"), "b")))
            # A list that close neighbours have filled is enlarged, so that it always has room for more.
            room = F.greatest(F.lit(width), 2 * F.count(F.when(F.col("close"), 1)).over(near))
            lists = write_once(ranked.withColumn("room", room).where("rank <= room OR close").drop("rank", "room"), "neighbours")
            graph = lists.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"), "cosine", "close").distinct()
            n_close, n_new = lists.where("close").agg(F.count("*"), F.count(F.when(F.col("new"), 1))).first()
            if before is not None and n_new <= ADDED * n_close:
                break
            before, found = n_close, _local_joins(lists, nodes, angle)
        close = write_once(graph.where("close"), "close-pairs")
        truth, complete = _audit(nodes, close, threshold, seed)
        if complete:
            return close.select("a", "b").unionByName(truth.select("a", "b")).distinct()
        # Longer lists each time, and other planes to start from.
        graph = graph.unionByName(truth.withColumn("close", F.lit(True)))
        width, seed = 2 * width, seed + 1


def _compared(pairs: DataFrame, owned: DataFrame, threshold: float) -> DataFrame:
    """``(vec_id, n, other)``: links counted between the vectors of each pair of balls
    (``a``, ``b``; a ball with itself counts the links within it), and one of them. Balls are
    cut into blocks, and only counts leave a comparison, never its pairs."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for left, right, same in zip(batch.column("left"), batch.column("right"), batch.column("same").to_pylist()):
                ids_a, ids_b = (side.values.field("vec_id").to_numpy() for side in (left, right))
                linked = _matrix(left.values.field("v")) @ _matrix(right.values.field("v")).T >= threshold
                if same:
                    linked &= ids_a[:, None] != ids_b
                for ids, others, hits in [(ids_a, ids_b, linked)] + [(ids_b, ids_a, linked.T)] * (not same):
                    some = np.flatnonzero(hits.any(axis=1))
                    rows.append((ids[some], hits[some].sum(axis=1), others[hits[some].argmax(axis=1)]))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*rows)], names=["vec_id", "n", "other"])

    parts = F.ceil(F.col("held") / CHUNK)
    dealt = owned.withColumn("part", F.pmod(F.xxhash64("vec_id"), parts))
    blocks = write_once(dealt.groupBy("leader", "part", "size").agg(F.collect_list(F.struct("vec_id", "v")).alias("block")), "blocks")
    joined = pairs.join(blocks.toDF("a", "part_a", "size", "left"), "a").join(blocks.toDF("b", "part_b", "size_b", "right"), "b")
    whole = joined.where("size = size_b AND (a < b OR part_a <= part_b)").withColumn("same", F.expr("a = b AND part_a = part_b"))
    return whole.select("left", "right", "same").mapInArrow(count, "vec_id long, n long, other long")


def linked_vectors(vectors: DataFrame, threshold: float = 0.9) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)``, one row per row of ``vectors``
    (``vec_id``, ``embedding``; others are ignored).

    Vectors link at a cosine of at least ``threshold`` in double precision.
    ``n_links`` counts the other ids linked directly, ``component_id`` is the
    smallest id reachable. Vectors without a direction link with nothing. Rows that
    repeat an id are one vector; rows without one have no component and are kept.
    """
    ship_package(vectors.sparkSession)
    units = write_once(unit_vectors(vectors), "units")
    # Chunks are about half full, so that few buckets are cut in two.
    bits = max(0, round(math.log2(max(units.count(), 1) / CHUNK * 2)))
    members = write_once(_balls(units, threshold, bits), "members")
    balls = write_once(members.groupBy("leader").agg((F.count("*") + 1).alias("held"), F.acos(F.least(F.min("cosine"), F.lit(1.0))).alias("radius")), "balls")
    alone = units.join(members, "vec_id", "left_anti").join(balls.withColumnRenamed("leader", "vec_id"), "vec_id", "left")
    nodes = write_once(alone.fillna(0.0, "radius").fillna(1, "held"), "nodes")
    close = write_once(_neighbour_graph(nodes, threshold, bits), "close-balls")

    pairs = close.unionByName(balls.select(F.col("leader").alias("a"), F.col("leader").alias("b")))
    owned = members.join(balls, "leader").select("leader", "vec_id", "held").join(units, "vec_id").unionByName(nodes.select(F.col("vec_id").alias("leader"), "vec_id", "held", "size", "v"))
    used = pairs.select(F.explode(F.array("a", "b")).alias("leader")).distinct()
    links = write_once(_compared(pairs, owned.join(used, "leader", "left_semi"), threshold), "vector-links")
    edges = links.select(F.col("vec_id").alias("src"), F.col("other").alias("dst")).unionByName(members.select(F.col("vec_id").alias("src"), F.col("leader").alias("dst")))
    labels = connected_components(edges.select(F.col("src").alias("node")), edges)
    counts = links.groupBy("vec_id").agg(F.sum("n").alias("n_links")).join(labels.toDF("vec_id", "component"), "vec_id")
    component = F.coalesce("component", "vec_id")
    return vectors.select(F.col("vec_id").cast("long")).join(counts, "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept")
    )


def linked_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Links and components of all rows of ``embeddings``."""
    return linked_vectors(read_table(spark, base_dir, "embeddings"))
