"""Exact-size stratified sampling without a window over a whole stratum.

Each row gets a seeded hash; the sample of a stratum is its ``k`` rows with the
smallest hashes, ``k = round(n * fraction)``. The threshold is found from a
histogram of hash buckets per stratum (a small table), so only the single
bucket that straddles the threshold is ranked, and a stratum holding most of
the rows is still spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUCKET_BITS = 16


def stratified_sample(
    df: DataFrame, stratum: str, row_id: str, fraction: float, seed: int = 42
) -> DataFrame:
    """Rows of ``df`` (distinct on ``row_id``) sampled per stratum: between
    floor(n * fraction) and ceil(n * fraction) rows, the same for the same seed."""
    h = F.xxhash64(F.lit(seed), F.col(row_id))
    rows = df.withColumn("__h", h).withColumn(
        "__bucket", F.shiftrightunsigned(F.col("__h"), 64 - BUCKET_BITS)
    )
    hist = rows.groupBy(stratum, "__bucket").agg(F.count(F.lit(1)).alias("__n"))
    by_bucket = Window.partitionBy(stratum).orderBy("__bucket")
    hist = (
        hist.withColumn("__before", F.sum("__n").over(by_bucket) - F.col("__n"))
        .withColumn("__total", F.sum("__n").over(Window.partitionBy(stratum)))
        .withColumn("__k", F.round(F.col("__total") * F.lit(fraction)).cast("long"))
        .where(F.col("__before") < F.col("__k"))
        .select(stratum, "__bucket", "__before", "__k", "__n")
    )
    picked = rows.join(hist, [stratum, "__bucket"])
    whole = picked.where(F.col("__before") + F.col("__n") <= F.col("__k"))
    edge = picked.where(F.col("__before") + F.col("__n") > F.col("__k"))
    rank = F.row_number().over(Window.partitionBy(stratum, "__bucket").orderBy("__h", row_id))
    edge = edge.withColumn("__r", rank).where(F.col("__before") + F.col("__r") <= F.col("__k")).drop("__r")
    return whole.unionByName(edge).drop("__h", "__bucket", "__before", "__k", "__n")
