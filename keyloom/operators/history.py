"""Version histories: which state a key was in, and from when to when."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyloom.session import write_once


def version_history(rows: DataFrame, key: str, order: str, state: Column, keep: list[str], slice_width: int = 1 << 20) -> DataFrame:
    """One row per version of each key: ``key, version_no, valid_from, valid_to,
    n_rows`` and the ``keep`` columns of its first row.

    In ``order`` (a whole number, distinct within a key), a row whose ``state`` differs
    from the row before starts a version. ``valid_to`` is where the next one starts,
    NULL for the last.

    One key may hold a large share of all rows, so no step orders all rows of a key.
    They are cut into slices of ``slice_width`` order values. A summary row per
    slice tells the next slice the state, the rows and the versions before it.
    """
    cut = rows.select(F.col(key), F.col(order).alias("at"), *[c for c in keep if c not in (key, order)], state.alias("state"))
    cut = cut.withColumn("slice", F.floor(F.col("at") / slice_width))
    in_order = Window.partitionBy(key).orderBy("slice")
    before = in_order.rowsBetween(Window.unboundedPreceding, -1)
    slices = cut.groupBy(key, "slice").agg(F.count("*").alias("n"), F.max_by("state", "at").alias("last"))
    slices = slices.select(
        key, "slice", F.lag("last").over(in_order).alias("state_before"), F.lag("n").over(in_order).isNull().alias("opens"),
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias("rows_before"), F.sum("n").over(Window.partitionBy(key)).alias("rows_in_all"),
    )
    in_slice = Window.partitionBy(key, "slice").orderBy("at")
    numbered = cut.join(write_once(slices, "history-slices"), [key, "slice"]).withColumn("place", F.row_number().over(in_slice))
    previous = F.when(F.col("place") == 1, F.col("state_before")).otherwise(F.lag("state").over(in_slice))
    first = F.col("opens") & (F.col("place") == 1)
    starts = numbered.withColumn("starts", first | ~F.col("state").eqNullSafe(previous)).where("starts")
    starts = write_once(starts.withColumn("row", F.col("rows_before") + F.col("place")).drop("state", "state_before", "place", "starts", "opens"), "version-starts")

    ahead = starts.groupBy(key, "slice").agg(F.count("*").alias("n"), F.min(F.struct("at", "row")).alias("first"))
    ahead = ahead.select(key, "slice", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("versions_before"), F.lead("first").over(in_order).alias("after"))
    following = F.coalesce(F.lead(F.struct("at", "row")).over(in_slice), F.col("after"))
    versions = starts.join(write_once(ahead, "version-slices"), [key, "slice"]).withColumn("next", following)
    return versions.select(
        key,
        (F.col("versions_before") + F.row_number().over(in_slice)).cast("int").alias("version_no"),
        F.col("at").alias("valid_from"),
        F.col("next.at").alias("valid_to"),
        (F.coalesce(F.col("next.row"), F.col("rows_in_all") + 1) - F.col("row")).alias("n_rows"),
        *[F.col(f"`{c}`") for c in keep],
    )
