"""Approximate reports against exact answers computed here."""

import math

from pyspark.sql import functions as F

from keyloom.functions.text import country_code
from keyloom.plans import query_log


def _distinct_requests(spark, sf):
    return query_log.requests(spark, sf)


def test_daily_distinct_users_within_bounds(spark, sf001):
    approx = {r["day"]: r["approx_uids"] for r in query_log.approx_daily_uids(spark, sf001).collect()}
    rows = query_log.query_log(spark, sf001).select("uid", query_log.request_time().alias("ts"))
    exact = {
        r["day"]: r["n"]
        for r in rows.where("uid IS NOT NULL AND ts IS NOT NULL")
        .groupBy(F.col("ts").cast("date").alias("day"))
        .agg(F.countDistinct("uid").alias("n"))
        .collect()
    }
    assert set(approx) == set(exact)
    within = sum(abs(approx[d] - n) <= 0.05 * n for d, n in exact.items())
    assert within >= 0.95 * len(exact)
    assert all(approx[d] == n for d, n in exact.items() if n < 100)


def test_sketches_merge_over_day_ranges(spark, sf001):
    sketches = query_log.uid_activity_sketches(spark, sf001)
    days = sorted(r["day"] for r in sketches.select("day").collect())
    lo, hi = days[0], days[len(days) // 3]
    est = query_log.distinct_users_between(sketches, lo, hi).first()["approx_uids"]
    rows = query_log.query_log(spark, sf001).select("uid", query_log.request_time().cast("date").alias("day"))
    exact = rows.where(F.col("uid").isNotNull() & F.col("day").between(lo, hi)).select("uid").distinct().count()
    assert abs(est - exact) <= 0.05 * exact


def test_length_quantiles_rank_error(spark, sf001):
    got = {r["country"]: r for r in query_log.length_quantiles(spark, sf001).collect()}
    rows = _distinct_requests(spark, sf001).where("query IS NOT NULL").select(
        country_code(F.col("country")).alias("country"), F.char_length("query").alias("n")
    )
    by_country = {}
    for r in rows.collect():
        by_country.setdefault(r["country"], []).append(r["n"])
    assert set(got) == set(by_country)
    for c, lengths in by_country.items():
        lengths.sort()
        n = len(lengths)
        for p, name in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            value = got[c][name]
            lo = sum(x < value for x in lengths)
            hi = sum(x <= value for x in lengths)
            target = math.ceil(p * n)
            assert lo - 0.01 * n <= target <= hi + 0.01 * n, (c, name)


def test_top_queries_thresholds(spark, sf001):
    got = {r["query_norm"]: r["est_count"] for r in query_log.top_queries(spark, sf001).collect()}
    norms = query_log.query_log(spark, sf001).where("query IS NOT NULL").select(
        query_log.normal_form(F.col("query")).alias("q")
    )
    total = norms.count()
    exact = {r["q"]: r["count"] for r in norms.groupBy("q").count().collect()}
    for q, n in exact.items():
        if n >= 0.001 * total:
            assert abs(got[q] - n) <= 0.0001 * total
        if n < 0.0005 * total:
            assert q not in got


def test_country_sample_sizes(spark, sf001):
    sample = query_log.country_sample(spark, sf001)
    sizes = {r["country"]: r["count"] for r in sample.groupBy("country").count().collect()}
    totals = {
        r["country"]: r["count"]
        for r in _distinct_requests(spark, sf001)
        .select(country_code(F.col("country")).alias("country"))
        .groupBy("country")
        .count()
        .collect()
    }
    for c, n in totals.items():
        assert math.floor(n / 100) <= sizes.get(c, 0) <= math.ceil(n / 100)
    assert sample.select("request_id").distinct().count() == sample.count()
    again = query_log.country_sample(spark, sf001)
    assert sorted(r[0] for r in sample.select("request_id").collect()) == sorted(
        r[0] for r in again.select("request_id").collect()
    )
