"""Time-ordered analyses of event logs: sessions and late arrivals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyloom.session import shared_dir, write_once


def stitched_sessions(local: DataFrame, user: str, gap_seconds: int) -> DataFrame:
    """Add ``session`` to ``(user, bucket, first_ts, last_ts)``, the active time buckets of
    each user: its number within the user. A bucket that starts more than the gap
    after the previous one ended opens a session."""
    in_order = Window.partitionBy(user).orderBy("bucket")
    previous = F.lag("last_ts").over(in_order)
    opens = previous.isNull() | (F.col("first_ts") > previous + F.expr(f"INTERVAL {int(gap_seconds)} SECONDS"))
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return local.withColumn("opens", opens.cast("int")).withColumn("session", F.sum("opens").over(so_far)).drop("opens")


def time_bucket(ts: str, seconds: int) -> Column:
    """The number of the stretch of ``seconds`` that a time lies in."""
    return F.floor(F.unix_micros(F.col(ts)) / F.lit(seconds * 1_000_000))


def sessionize(
    events: DataFrame,
    user: str,
    ts: str,
    gap_seconds: int = 1800,
    bucket_seconds: int = 300,
    distinct_col: str | None = None,
) -> DataFrame:
    """Split each user's events into sessions: a gap longer than ``gap_seconds``
    starts a new one (a gap of exactly that length stays in the session).

    One user may hold a large share of all events, so events are first reduced to
    time buckets with partial aggregation. Within a bucket no longer than the gap
    no session can end, so only the buckets are put in order, per user.

    Returns ``user, start_ts, end_ts, n_requests`` (and ``n_distinct_<col>``,
    named ``n_distinct_queries`` for the column ``query``).
    """
    if bucket_seconds > gap_seconds:
        raise ValueError("a bucket must not be longer than the gap that ends a session")
    extra = [distinct_col] if distinct_col else []
    # Stored, so the events are read and shuffled once although two branches use them.
    shared_dir(events.sparkSession)
    reduced = events.groupBy(user, time_bucket(ts, bucket_seconds).alias("bucket"), *extra).agg(
        F.min(ts).alias("first_ts"), F.max(ts).alias("last_ts"), F.count(F.lit(1)).alias("n")
    ).checkpoint()
    local = reduced.groupBy(user, "bucket").agg(F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"), F.sum("n").alias("n"))
    local = stitched_sessions(local, user, gap_seconds)
    sessions = local.groupBy(user, "session").agg(
        F.min("first_ts").alias("start_ts"), F.max("last_ts").alias("end_ts"), F.sum("n").cast("long").alias("n_requests")
    )
    if distinct_col is None:
        return sessions.drop("session")
    name = "n_distinct_queries" if distinct_col == "query" else f"n_distinct_{distinct_col}"
    distinct = reduced.join(local.select(user, "bucket", "session"), [user, "bucket"]).groupBy(user, "session").agg(F.countDistinct(distinct_col).alias(name))
    return sessions.join(distinct, [user, "session"]).select(user, "start_ts", "end_ts", "n_requests", name)


def next_events(events: DataFrame, user: str, ts: str, tie: str, value: str, gap_seconds: int = 1800, bucket_seconds: int = 300) -> DataFrame:
    """``(user, value, next_value)``: each event with a ``value`` and the one right after
    it in the same session. Events without a value keep a session going but are
    passed over. Ties in time go by ``tie``.

    Only events of one time bucket are put in order together; the last of a bucket is
    followed by the first of the session's next bucket that has any."""
    cut = write_once(events.select(user, ts, tie, value, time_bucket(ts, bucket_seconds).alias("bucket")), "session-events")
    active = cut.groupBy(user, "bucket").agg(F.min(ts).alias("first_ts"), F.max(ts).alias("last_ts"))
    sessions = stitched_sessions(active, user, gap_seconds).select(user, "bucket", "session")
    valued = cut.where(F.col(value).isNotNull())
    in_bucket = Window.partitionBy(user, "bucket").orderBy(ts, tie)
    inside = valued.select(user, value, F.lead(value).over(in_bucket).alias(f"next_{value}"))
    place = F.struct(ts, tie)
    ends = valued.groupBy(user, "bucket").agg(F.min_by(value, place).alias("first"), F.max_by(value, place).alias("last")).join(sessions, [user, "bucket"])
    across = ends.select(user, F.col("last").alias(value), F.lead("first").over(Window.partitionBy(user, "session").orderBy("bucket")).alias(f"next_{value}"))
    return inside.unionByName(across).where(F.col(f"next_{value}").isNotNull())


def late_rows(
    scan: DataFrame, ts, allowed_delay_seconds: int = 3600, chunk_rows: int = 1 << 20
) -> DataFrame:
    """Flag rows whose time is more than ``allowed_delay_seconds`` earlier than the
    greatest time among earlier rows of the same file (arrival order is the
    row's position in its file).

    A file is cut into chunks of ``chunk_rows`` rows. The running maximum is the
    larger of the maximum of all earlier chunks (a window over a table of
    one row per chunk) and the maximum of earlier rows in the same chunk (a
    window over at most ``chunk_rows`` rows), so no task holds a whole file.
    ``scan`` must be a file scan (it reads the ``_metadata`` of each row) and
    ``ts`` a Column computing the row's time over it. Adds ``ts``, ``__file``,
    ``__pos`` and ``late`` (NULL when the time is NULL).
    """
    rows = scan.select(
        "*",
        ts.alias("ts"),
        F.col("_metadata.file_path").alias("__file"),
        F.col("_metadata.row_index").alias("__pos"),
    ).withColumn("__chunk", F.floor(F.col("__pos") / F.lit(chunk_rows)))
    ts = "ts"
    chunk_max = rows.groupBy("__file", "__chunk").agg(F.max(ts).alias("__cmax"))
    earlier_chunks = Window.partitionBy("__file").orderBy("__chunk").rowsBetween(
        Window.unboundedPreceding, -1
    )
    chunk_max = chunk_max.withColumn("__prefix", F.max("__cmax").over(earlier_chunks)).drop("__cmax")
    earlier_rows = Window.partitionBy("__file", "__chunk").orderBy("__pos").rowsBetween(
        Window.unboundedPreceding, -1
    )
    seen = F.greatest(F.col("__prefix"), F.max(ts).over(earlier_rows))
    return (
        rows.join(chunk_max, ["__file", "__chunk"])
        .withColumn("__seen", seen)
        .withColumn(
            "late",
            F.when(
                F.col(ts).isNotNull(),
                F.coalesce(
                    F.col(ts) < F.col("__seen") - F.expr(f"INTERVAL {int(allowed_delay_seconds)} SECONDS"),
                    F.lit(False),
                ),
            ),
        )
        .drop("__chunk", "__prefix", "__seen")
    )
