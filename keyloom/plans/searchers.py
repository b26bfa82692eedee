"""What users search for next, and who they are."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyloom.functions.text import normal_form, strip_space
from keyloom.operators.sessions import next_events
from keyloom.plans.query_log import SESSION_GAP_SECONDS, query_log, request_time, requests
from keyloom.session import write_once

SUGGESTIONS = 5


def next_queries(spark: SparkSession, base_dir: str, most: int = SUGGESTIONS) -> DataFrame:
    """For each query, the ones that most users ask right after it in a session."""
    norm = normal_form(F.col("query"))
    rows = requests(spark, base_dir, "uid", "sttime", "query").withColumn("ts", request_time()).where("uid IS NOT NULL AND ts IS NOT NULL")
    rows = rows.withColumn("query", norm).withColumn("query", F.when(F.col("query") != "", F.col("query")))
    steps = next_events(rows, "uid", "ts", "request_id", "query", SESSION_GAP_SECONDS).where("query != next_query")
    # By user first: a crawler's many steps shrink to one row before pairs are counted.
    per_user = steps.groupBy("query", "next_query", "uid").agg(F.count("*").alias("n"))
    pairs = per_user.groupBy("query", "next_query").agg(F.count("*").alias("n_uids"), F.sum("n").alias("n_steps"))
    best = Window.partitionBy("query").orderBy(F.desc("n_uids"), F.desc("n_steps"), "next_query")
    ranked = pairs.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most)
    return ranked.select(F.col("query").alias("query_norm"), "rank", "next_query", "n_uids", "n_steps")


def user_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per user: activity, usual place and device, and the intents of the requests.

    Each request is turned into tagged values, which are counted per user before one
    grouping picks the most frequent ones. So a crawler costs one row per distinct value."""
    log = query_log(spark, base_dir).where("uid IS NOT NULL")
    log = log.select("request_id", "uid", "sttime", "province", "city", F.col("properties")["device"].alias("devices"), "intension")
    rows = log.distinct().withColumn("ts", request_time())
    value = lambda kind, a, b=None: F.struct(F.lit(kind).alias("kind"), a.cast("string").alias("a"), (F.lit(None) if b is None else b).cast("string").alias("b"))
    device = lambda d: F.lower(strip_space(d))
    listed = lambda kind, c: F.coalesce(F.transform(F.array_compact(F.array_distinct(c)), lambda x: value(kind, x)), F.array().cast("array<struct<kind:string,a:string,b:string>>"))
    place = F.filter(F.array(value("place", F.col("province"), F.col("city"))), lambda x: x["a"].isNotNull() & x["b"].isNotNull())
    values = F.concat(F.array(value("day", F.to_date("ts"))), place, listed("device", F.transform("devices", device)), listed("intent", F.col("intension")))
    counts = rows.select("uid", "ts", F.inline(values)).groupBy("uid", "kind", "a", "b").agg(F.count("*").alias("n"), F.min("ts").alias("first"), F.max("ts").alias("last"))
    of = lambda kind, c: F.when(F.col("kind") == kind, c)
    # The most frequent value; of equals the smallest.
    usual = lambda kind: F.min(of(kind, F.struct((-F.col("n")).alias("n"), "a", "b")))
    profiles = counts.groupBy("uid").agg(
        F.sum(of("day", F.col("n"))).alias("n_requests"), F.min("first").alias("first_seen"), F.max("last").alias("last_seen"),
        F.count(of("day", F.col("a"))).alias("n_days"), usual("place").alias("place"), usual("device").alias("device"),
        F.map_from_entries(F.collect_list(of("intent", F.struct("a", "n")))).alias("intents"),
    )
    return profiles.select(
        "uid", "n_requests", "first_seen", "last_seen", "n_days", F.col("place.a").alias("province"), F.col("place.b").alias("city"), F.col("device.a").alias("device"), "intents"
    )


def user_weeks(spark: SparkSession, base_dir: str, *cols: str) -> DataFrame:
    """Requests with a user and a readable time, with the Monday of their week (UTC)."""
    rows = requests(spark, base_dir, "uid", "sttime", *cols).withColumn("ts", request_time()).where("uid IS NOT NULL AND ts IS NOT NULL")
    return rows.select("uid", *cols, F.date_trunc("week", "ts").cast("date").alias("week"))


TRENDING = 10


def trending_queries(spark: SparkSession, base_dir: str, most: int = TRENDING) -> DataFrame:
    """Per week the queries that gained the most users over the week before. The first week
    of the log, and any after a week without requests, has nothing to be compared with."""
    norm = normal_form(F.col("query"))
    asked = user_weeks(spark, base_dir, "query").select("week", norm.alias("query_norm"), "uid").where("query_norm != ''").distinct()
    counts = write_once(asked.groupBy("week", "query_norm").agg(F.count("*").alias("n_uids")), "weekly-queries")
    before = counts.select(F.date_add("week", 7).alias("week"), "query_norm", F.col("n_uids").alias("n_uids_before"))
    compared = counts.join(before.select("week").distinct(), "week", "left_semi").join(before, ["week", "query_norm"], "left").fillna(0, "n_uids_before")
    gain = F.col("n_uids") - F.col("n_uids_before")
    best = Window.partitionBy("week").orderBy(gain.desc(), F.desc("n_uids"), "query_norm")
    ranked = compared.where(gain > 0).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most)
    return ranked.select("week", "rank", "query_norm", "n_uids", "n_uids_before")


def returning_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """Of the users first seen in a week, how many search again in each later week."""
    # A user has at most one entry per week, so the sets stay small.
    weeks = user_weeks(spark, base_dir).groupBy("uid").agg(F.min("week").alias("cohort_week"), F.collect_set("week").alias("weeks"))
    later = F.floor(F.datediff("week", "cohort_week") / 7).cast("int")
    counts = weeks.select("cohort_week", F.explode("weeks").alias("week")).groupBy("cohort_week", later.alias("weeks_later")).agg(F.count("*").alias("n_uids"))
    cohort = F.max(F.when(F.col("weeks_later") == 0, F.col("n_uids"))).over(Window.partitionBy("cohort_week"))
    return counts.select("cohort_week", "weeks_later", cohort.alias("n_cohort"), "n_uids")
