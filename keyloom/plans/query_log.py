"""Jobs over the search query log that feeds the keyless document load.

Re-sent requests are identical rows sharing ``request_id``; every report that
counts requests counts each ``request_id`` once. Request time is the
``sttime`` text read by the four accepted formats.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyloom.functions.temporal import parse_multi_format
from keyloom.functions.text import country_code, normal_form, standard_terms, strip_space
from keyloom.operators.graph import connected_components, star_edges, with_component_sizes
from keyloom.operators.merge import new_ids
from keyloom.operators.sample import stratified_sample
from keyloom.operators.sessions import late_rows, sessionize
from keyloom.operators.sketches import distinct_estimate, distinct_sketch, quantiles
from keyloom.session import read_table, run_dir, use_utc
from keyloom.sources.documents import write_documents


def query_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """The raw query log in a UTC session."""
    use_utc(spark)
    return read_table(spark, base_dir, "query_log")


def requests(spark: SparkSession, base_dir: str, *cols: str) -> DataFrame:
    """One row per request_id with the given columns (all when none given).
    Selecting first lets the scan read only those columns. Rows sharing a
    request_id are identical copies, so a plain ``distinct`` (a hash
    aggregate on the row) removes re-sends; map columns cannot be hashed, so
    with one of them the rows are de-duplicated on request_id instead."""
    log = query_log(spark, base_dir)
    if cols:
        log = log.select("request_id", *[c for c in cols if c != "request_id"])
    if any(isinstance(f.dataType, T.MapType) for f in log.schema.fields):
        return log.dropDuplicates(["request_id"])
    return log.distinct()


def request_time(c: str = "sttime") -> Column:
    """The request time read from its text by the four accepted formats."""
    return parse_multi_format(F.col(c))


def dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """The log with re-sent requests removed."""
    return requests(spark, base_dir)


def time_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write requests with a readable time (parsed) and a quarantine of the
    rest with a reason; return the quarantine."""
    rows = requests(spark, base_dir).withColumn("ts", request_time())
    out = run_dir(spark, "query-log-time")
    rows.where(F.col("ts").isNotNull()).write.parquet(f"{out}/clean")
    blank = F.col("sttime").isNull() | (strip_space(F.col("sttime")) == "")
    quarantine = rows.where(F.col("ts").isNull()).select(
        "request_id", "sttime", F.when(blank, "missing").otherwise("unparseable").alias("reason")
    )
    quarantine.write.parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/quarantine")


def daily_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requests, users and distinct queries per UTC day and country."""
    rows = requests(spark, base_dir, "sttime", "country", "uid", "query")
    ts = request_time()
    return (
        rows.where(ts.isNotNull())
        .groupBy(ts.cast("date").alias("day"), country_code(F.col("country")).alias("country"))
        .agg(
            F.count(F.lit(1)).alias("n_requests"),
            F.countDistinct("uid").alias("n_uids"),
            F.countDistinct("query").alias("n_queries"),
        )
    )


HOT_SHARE = 0.01


def hot_uids(spark: SparkSession, base_dir: str, min_share: float = HOT_SHARE) -> DataFrame:
    """Users with at least ``min_share`` of all distinct requests. The total is a
    scalar subquery, so it is computed once and never joined as a cross product."""
    rows = requests(spark, base_dir, "uid", "query")
    total = rows.select(F.count(F.lit(1))).scalar()
    per_uid = rows.where(F.col("uid").isNotNull()).groupBy("uid").agg(
        F.count(F.lit(1)).alias("n_requests"), F.countDistinct("query").alias("n_distinct_queries")
    )
    return per_uid.select(
        "uid", "n_requests", (F.col("n_requests") / total).cast("double").alias("share"), "n_distinct_queries"
    ).where(F.col("share") >= F.lit(min_share))


def property_facets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requests per property key and value of the nested properties map."""
    rows = requests(spark, base_dir, "properties")
    entries = rows.select("request_id", F.explode("properties").alias("prop_key", "vals"))
    values = entries.select(
        "request_id", "prop_key", F.explode_outer(F.array_distinct("vals")).alias("prop_value")
    )
    return values.groupBy("prop_key", "prop_value").agg(F.count(F.lit(1)).alias("n_requests"))


def intension_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requests per labelled intent and country (NULL label for unlabelled requests)."""
    rows = requests(spark, base_dir, "country", "intension")
    labels = F.when(F.col("intension").isNull(), F.array(F.lit(None).cast("string"))).otherwise(
        F.array_distinct("intension")
    )
    return (
        rows.select(country_code(F.col("country")).alias("country"), F.explode(labels).alias("label"))
        .groupBy("country", "label")
        .agg(F.count(F.lit(1)).alias("n_requests"))
    )


SESSION_GAP_SECONDS = 30 * 60


def uid_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """User sessions split by more than 30 minutes of inactivity."""
    rows = requests(spark, base_dir, "uid", "sttime", "query").withColumn("ts", request_time())
    rows = rows.where(F.col("uid").isNotNull() & F.col("ts").isNotNull())
    return sessionize(rows, "uid", "ts", SESSION_GAP_SECONDS, distinct_col="query")


def late_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per UTC day: rows and rows arriving more than an hour behind the latest
    time already seen in their file. A re-sent request is late when all its
    copies are."""
    scan = query_log(spark, base_dir).select("request_id", "sttime", "_metadata")
    flagged = late_rows(scan, request_time(), 3600).where(F.col("ts").isNotNull())
    each = flagged.groupBy("request_id").agg(F.min("ts").alias("ts"), F.every("late").alias("late"))
    return each.groupBy(F.col("ts").cast("date").alias("day")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count(F.when(F.col("late"), 1)).alias("n_late")
    )


def region_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Request counts over country, province and city with subtotals and a grand total."""
    rows = requests(spark, base_dir, "country", "province", "city").withColumn(
        "country", country_code(F.col("country"))
    )
    rolled = rows.rollup("country", "province", "city").agg(
        F.count(F.lit(1)).alias("n_requests"),
        (F.grouping("country") + F.grouping("province") + F.grouping("city")).alias("__up"),
    )
    return rolled.select(
        (F.lit(3) - F.col("__up")).cast("int").alias("level"), "country", "province", "city", "n_requests"
    )


def query_log_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every row a new document with a fresh id; sttime read as a timestamp."""
    log = query_log(spark, base_dir)
    docs = new_ids(log.withColumn("sttime", request_time()))
    out = run_dir(spark, "documents-query-log")
    write_documents(docs, out)
    return spark.read.parquet(out)


def sttime_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every distinct time text with its reading."""
    return query_log(spark, base_dir).select("sttime").distinct().select("sttime", request_time().alias("ts"))


# ---- text --------------------------------------------------------------------


def normalized_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requests and users per query normal form (case and spacing folded).

    Requests are first counted per (exact query, user), so the Unicode
    normalisation (the one Python step) runs once per distinct pair instead
    of once per request, and the shuffle carries counts, not rows."""
    rows = requests(spark, base_dir, "query", "uid").where(F.col("query").isNotNull())
    per_text = rows.groupBy("query", "uid").agg(F.count(F.lit(1)).alias("n"))
    return per_text.groupBy(normal_form(F.col("query")).alias("query_norm")).agg(
        F.sum("n").cast("long").alias("n_requests"), F.countDistinct("uid").alias("n_uids")
    )


def postings(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every standard term, the sorted distinct requests whose query holds it.

    Lists are built and sorted in pieces per (term, first two characters of
    the request id) by many tasks; the pieces of a term are then joined in
    prefix order, which is already the sorted order, so no task sorts a whole
    term's list. The list itself is the output row, so a term found in most
    requests still makes one large row."""
    rows = requests(spark, base_dir, "query")
    # Each request is one row here, so its different terms are found within the row.
    pairs = rows.select("request_id", F.explode(F.array_distinct(standard_terms(F.col("query")))).alias("term"))
    pieces = pairs.groupBy("term", F.substring("request_id", 1, 2).alias("__p")).agg(
        F.count(F.lit(1)).alias("__n"), F.array_sort(F.collect_list("request_id")).alias("__ids")
    )
    return pieces.groupBy("term").agg(
        F.sum("__n").cast("long").alias("n_docs"),
        F.flatten(
            F.transform(F.array_sort(F.collect_list(F.struct("__p", "__ids"))), lambda x: x["__ids"])
        ).alias("postings"),
    )


TOP_TERMS = 10
TOP_SPREAD = 64


def top_terms_by_country(spark: SparkSession, base_dir: str, k: int = TOP_TERMS) -> DataFrame:
    """Ten most frequent standard terms per country. Top-k runs in two steps: per
    (country, term bucket) and then per country over at most ``64 * k``
    candidates, so a country holding most requests is ranked by many tasks."""
    rows = requests(spark, base_dir, "country", "query")
    terms = rows.select(
        country_code(F.col("country")).alias("country"), F.explode(standard_terms(F.col("query"))).alias("term")
    )
    counts = terms.groupBy("country", "term").agg(F.count(F.lit(1)).alias("n"))
    order = [F.col("n").desc(), F.col("term").asc()]
    bucket = F.pmod(F.xxhash64("term"), F.lit(TOP_SPREAD))
    local = (
        counts.withColumn("__b", bucket)
        .withColumn("__r", F.row_number().over(Window.partitionBy("country", "__b").orderBy(*order)))
        .where(F.col("__r") <= k)
    )
    ranked = local.withColumn("rank", F.row_number().over(Window.partitionBy("country").orderBy(*order)))
    return ranked.where(F.col("rank") <= k).select("country", F.col("rank").cast("int"), "term", "n")


# ---- approximate statistics and sampling ----------------------------------


def approx_daily_uids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct users per UTC day."""
    rows = query_log(spark, base_dir).select("uid", request_time().alias("ts"))
    rows = rows.where(F.col("ts").isNotNull() & F.col("uid").isNotNull())
    return rows.groupBy(F.col("ts").cast("date").alias("day")).agg(
        distinct_estimate(F.col("uid")).alias("approx_uids")
    )


def uid_activity_sketches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per UTC day a mergeable HLL sketch of active users; union the sketches
    of any day range with :func:`distinct_users_between`."""
    rows = query_log(spark, base_dir).select("uid", request_time().alias("ts"))
    rows = rows.where(F.col("ts").isNotNull() & F.col("uid").isNotNull())
    daily = rows.groupBy(F.col("ts").cast("date").alias("day")).agg(
        distinct_sketch(F.col("uid")).alias("uid_sketch"), F.count(F.lit(1)).alias("n_rows")
    )
    out = run_dir(spark, "uid-sketches")
    daily.write.parquet(out)
    return spark.read.parquet(out).withColumn("approx_uids", F.hll_sketch_estimate("uid_sketch"))


def distinct_users_between(sketches: DataFrame, first_day, last_day) -> DataFrame:
    """Estimated distinct users over a day range, from the daily sketches."""
    return sketches.where(F.col("day").between(first_day, last_day)).agg(
        F.hll_sketch_estimate(F.hll_union_agg("uid_sketch", True)).alias("approx_uids")
    )


TOP_QUERY_SHARE = 0.001
TOP_QUERY_FLOOR = 0.00075


def top_queries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Frequent normalised queries (over rows, re-sends included). Counts are
    summed with map-side partial aggregation, so they are exact; the cut-off
    sits between the must-report (0.1%) and must-not-report (0.05%) shares.
    Exact texts are counted first, so the Unicode normalisation runs once per
    distinct text."""
    per_text = (
        query_log(spark, base_dir).where(F.col("query").isNotNull()).groupBy("query").agg(F.count(F.lit(1)).alias("n"))
    )
    total = per_text.select(F.sum("n")).scalar()
    counts = per_text.groupBy(normal_form(F.col("query")).alias("query_norm")).agg(
        F.sum("n").cast("long").alias("est_count")
    )
    return counts.where(F.col("est_count") >= total * F.lit(TOP_QUERY_FLOOR))


def length_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate 50th, 90th and 99th percentiles of query length per country."""
    rows = requests(spark, base_dir, "country", "query").where(F.col("query").isNotNull())
    q = quantiles(F.char_length("query"), [0.5, 0.9, 0.99])
    return rows.groupBy(country_code(F.col("country")).alias("country")).agg(q.alias("q")).select(
        "country", *[F.col("q")[i].cast("int").alias(n) for i, n in enumerate(["p50", "p90", "p99"])]
    )


SAMPLE_FRACTION = 0.01
SAMPLE_SEED = 20240427


def country_sample(spark: SparkSession, base_dir: str, seed: int = SAMPLE_SEED) -> DataFrame:
    """A reproducible one-in-a-hundred sample of requests per country."""
    rows = requests(spark, base_dir, "country").select(
        "request_id", country_code(F.col("country")).alias("country")
    )
    return stratified_sample(rows, "country", "request_id", SAMPLE_FRACTION, seed).select("request_id", "country")


# ---- graph -------------------------------------------------------------------


def uid_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Users linked through the same ip on the same UTC day, transitively."""
    rows = query_log(spark, base_dir).select("uid", "ip", request_time().alias("ts"))
    users = rows.where(F.col("uid").isNotNull())
    members = users.where(F.col("ts").isNotNull()).select(
        "ip", F.col("ts").cast("date").alias("day"), F.col("uid").alias("node")
    )
    edges = star_edges(members, ["ip", "day"])
    labels = connected_components(users.select(F.col("uid").alias("node")), edges)
    return with_component_sizes(labels).select(
        F.col("node").alias("uid"), "component", F.col("component_size").cast("long")
    )


# ---- intent classification ---------------------------------------------------


def _held_out() -> Column:
    """Requests kept out of training to measure quality: id ending in 0, 1 or 2."""
    return F.substring(F.col("request_id"), -1, 1).isin("0", "1", "2")


def _labelled() -> Column:
    return F.col("intension").isNotNull() & (F.size("intension") > 0)


def _intent_split(spark: SparkSession, base_dir: str):
    from keyloom.operators.classify import train_intent_model

    rows = requests(spark, base_dir, "query", "intension").where(F.col("query").isNotNull())
    model = train_intent_model(rows.where(_labelled() & ~_held_out()), "query", "intension")
    return rows, model


def intent_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Label unlabelled requests and the held-out ones with the learned model."""
    from keyloom.operators.classify import predict_intent

    rows, model = _intent_split(spark, base_dir)
    targets = rows.where(F.col("intension").isNull() | _held_out())
    return predict_intent(model, targets, "query").select("request_id", "label")


def intent_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Held-out precision and recall per label: a prediction is right when the
    label is among the request's true labels."""
    from keyloom.operators.classify import predict_intent

    rows, model = _intent_split(spark, base_dir)
    held = predict_intent(model, rows.where(_labelled() & _held_out()), "query")
    predicted = held.groupBy(F.col("label")).agg(
        F.count(F.lit(1)).alias("n_predicted"),
        F.count(F.when(F.array_contains("intension", F.col("label")), 1)).alias("n_correct"),
    )
    truth = held.select("label", F.explode(F.array_distinct("intension")).alias("true_label")).groupBy(
        "true_label"
    ).agg(
        F.count(F.lit(1)).alias("n_true"),
        F.count(F.when(F.col("label") == F.col("true_label"), 1)).alias("n_found"),
    )
    out = truth.join(predicted, truth.true_label == predicted.label, "full_outer")
    return out.select(
        F.coalesce("true_label", "label").alias("label"),
        F.coalesce("n_true", F.lit(0)).alias("n_true"),
        F.coalesce("n_predicted", F.lit(0)).alias("n_predicted"),
        F.coalesce("n_correct", F.lit(0)).alias("n_correct"),
        (F.col("n_correct") / F.col("n_predicted")).alias("precision"),
        (F.col("n_found") / F.col("n_true")).alias("recall"),
    )
