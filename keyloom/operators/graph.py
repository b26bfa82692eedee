"""Connected components over DataFrames.

Groups that link nodes (same ip and day, same normalised name) are turned into
star edges to the group's smallest node, never into all pairs of the group, so
a hot group costs edges linear in its size. Components are then found by
min-label propagation with pointer jumping; each round is two joins and an
aggregate, and its result is written to the shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyloom.session import write_once


def star_edges(members: DataFrame, group_cols: list[str], node: str = "node") -> DataFrame:
    """Edges ``(src, dst)`` from every member of a group to the group's smallest
    member. ``min`` aggregates partially, and the hubs are stored before they are
    joined back, so that adaptive execution can split a hot group's rows."""
    distinct = members.select(*group_cols, F.col(node).alias("node")).where(F.col("node").isNotNull()).distinct()
    hub = write_once(distinct.groupBy(*group_cols).agg(F.min("node").alias("hub")), "hubs")
    return (
        distinct.join(hub, group_cols)
        .where(F.col("node") != F.col("hub"))
        .select(F.col("node").alias("src"), F.col("hub").alias("dst"))
        .distinct()
    )


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``(node, component)``: component is the smallest node (by ordering of the
    node type) reachable from the node. ``nodes`` has a ``node`` column, edges
    ``src`` and ``dst``; edges are used in both directions.

    Each round a node takes the smallest label among itself and its
    neighbours, then jumps to its label's label. Labels only fall and stay
    inside the component, so the fixpoint is the component minimum; jumping
    halves chain lengths, so rounds grow with the log of the diameter. Labels
    are stored before each join: a join of stored rows on a hot label is split
    at run time, one of fresh aggregates is not.
    """
    both = write_once(
        edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct(),
        "edges",
    )
    own = nodes.select("node", F.col("node").alias("label")).unionByName(both.toDF("node", "label"))
    labels = write_once(own.groupBy("node").agg(F.min("label").alias("label")), "labels")
    while True:
        parent = labels.toDF("p_node", "p_label")
        jumped = labels.join(parent, labels.label == parent.p_node).select("node", F.col("p_label").alias("label"))
        offered = both.join(labels, both.src == labels.node).select(F.col("dst").alias("node"), "label")
        settled = write_once(
            jumped.withColumn("old", F.lit(True)).unionByName(offered.withColumn("old", F.lit(False)))
            .groupBy("node").agg(F.min("label").alias("label"), F.min(F.when(F.col("old"), F.col("label"))).alias("old")),
            "labels",
        )
        before, labels = labels, settled.select("node", "label")
        if settled.where("label != old").isEmpty() and before.join(labels, ["node", "label"], "left_anti").isEmpty():
            return labels.select("node", F.col("label").alias("component"))


def with_component_sizes(labels: DataFrame) -> DataFrame:
    """Add ``component_size``: nodes per component (an aggregate joined back on
    the component key, no window over a possibly huge component). The sizes are
    stored first, so that the join can split a hot component."""
    sizes = write_once(labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size")), "sizes")
    return labels.join(sizes, "component")
