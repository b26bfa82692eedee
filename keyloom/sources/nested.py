"""Lists of groups holding lists: flatten to rows and rebuild in order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

NEST_SCHEMA = T.StructType(
    [
        T.StructField("a", T.StringType()),
        T.StructField(
            "nestArray1",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("b", T.StringType()),
                        T.StructField(
                            "nestArray2",
                            T.ArrayType(T.StructType([T.StructField("c", T.StringType())])),
                        ),
                    ]
                )
            ),
        ),
    ]
)


RECORD_ID = "record_id"


def with_record_id(df: DataFrame) -> DataFrame:
    """Add ``record_id``, a hash of the whole record: re-sent copies share it,
    different records sharing a name do not."""
    return df.withColumn(RECORD_ID, F.md5(F.to_json(F.struct(*[F.col(c) for c in df.columns]))))


def flatten_nested(df: DataFrame, outer: str = "nestArray1", inner: str = "nestArray2") -> DataFrame:
    """One row per innermost element with 0-based positions ``i`` and ``j``. An
    outer group with an empty inner list gives one row with ``j`` and ``c``
    NULL; an empty outer list gives one row with ``i``, ``b``, ``j``, ``c`` NULL.
    A ``record_id`` column, when present, is carried along."""
    keep = [RECORD_ID] if RECORD_ID in df.columns else []
    step = df.select("a", *keep, F.posexplode_outer(outer).alias("i", "g"))
    step = step.select(
        "a", *keep, "i", F.col("g.b").alias("b"), F.posexplode_outer(f"g.{inner}").alias("j", "e")
    )
    return step.select(
        "a", F.col("i").cast("int").alias("i"), "b", F.col("j").cast("int").alias("j"), F.col("e.c").alias("c"),
        *keep,
    )


def rebuild_nested(flat: DataFrame) -> DataFrame:
    """Group flattened rows back into one record per ``a`` (NULL ``a`` left out),
    or per ``(a, record_id)`` when the rows carry a record id, lists ordered by
    ``i`` and ``j``. Identical re-sent rows collapse first. Each collected list
    is one record's own list, so its size is the record's."""
    rows = flat.where(F.col("a").isNotNull()).distinct()
    rec = ["a", RECORD_ID] if RECORD_ID in flat.columns else ["a"]
    groups = rows.groupBy(*rec, "i").agg(
        F.first("b", ignorenulls=True).alias("b"),
        F.array_sort(F.collect_list(F.when(F.col("j").isNotNull(), F.struct("j", "c")))).alias("inner"),
    )
    groups = groups.select(
        *rec,
        "i",
        F.struct(
            F.col("b").alias("b"),
            F.transform("inner", lambda e: F.struct(e["c"].alias("c"))).alias("nestArray2"),
        ).alias("g"),
    )
    records = groups.groupBy(*rec).agg(
        F.array_sort(F.collect_list(F.when(F.col("i").isNotNull(), F.struct("i", "g")))).alias("outer")
    )
    return records.select(
        "a", F.transform("outer", lambda e: e["g"]).cast(NEST_SCHEMA["nestArray1"].dataType).alias("nestArray1")
    )
