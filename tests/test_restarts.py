"""Incremental and streaming loads survive stops and restarts."""

import os

from pyspark.sql import functions as F

from keyloom.plans import cells, documents
from keyloom.plans.index import DocumentIndex
from keyloom.plans.incremental import load_document_batches
from keyloom.session import run_dir
from keyloom.streaming.loads import stream_documents
from keyloom.streaming.query_log import dedup_requests

from helpers import rows


def test_incremental_documents_resume(spark, sf0001):
    target = run_dir(spark, "test-incremental")
    partial = documents.load_incremental(spark, sf0001, target=target, stop_after=4)
    assert partial.where(F.col("batch_no") > 4).count() == 0
    final = documents.load_incremental(spark, sf0001, target=target)
    again = documents.load_incremental(spark, sf0001, target=target)
    full = documents.load_replace(spark, sf0001)
    assert rows(final) == rows(full) == rows(again)


def test_late_batch_and_rerun_give_the_same_table(spark, sf0001):
    batches = spark.read.parquet(os.path.join(sf0001, "person_batches.parquet"))
    index = DocumentIndex(spark, run_dir(spark, "test-late"), "persons")
    index.put_table(spark.read.parquet(os.path.join(sf0001, "stored_documents.parquet")))
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        load_document_batches(index, batches.where("batch_no != 2"), ["name", "birthday"])
        spark.conf.set("spark.sql.shuffle.partitions", "3")  # a restart may have other settings
        late = load_document_batches(index, batches, ["name", "birthday"])
        n_loads = len(index.folders.all())
        again = load_document_batches(index, batches, ["name", "birthday"])
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
    assert len(index.folders.all()) == n_loads == 13
    assert rows(late) == rows(again) == rows(documents.load_replace(spark, sf0001))


def test_incremental_cells_resume(spark, sf0001):
    target = run_dir(spark, "test-incremental-cells")
    cells.person_load_incremental(spark, sf0001, target=target, stop_after=5)
    final = cells.person_load_incremental(spark, sf0001, target=target)
    assert rows(final) == rows(cells.person_load(spark, sf0001))


def _parts(spark, sf, table, key, parts):
    """One table cut into ``parts`` pieces in key order, to arrive one by one."""
    df = spark.read.parquet(os.path.join(sf, f"{table}.parquet"))
    bounds = df.approxQuantile(key, [i / parts for i in range(1, parts)], 0.0)
    edges = [None, *bounds, None]
    out = []
    for i in range(parts):
        part = df
        if edges[i] is not None:
            part = part.where(F.col(key) > edges[i])
        if edges[i + 1] is not None:
            part = part.where(F.col(key) <= edges[i + 1])
        out.append(part)
    return out


def test_stream_dedup_restart_emits_each_request_once(spark, sf0001):
    base = run_dir(spark, "test-stream-dedup")
    feed, out, ckpt = f"{base}/feed", f"{base}/out", f"{base}/ckpt"
    log = spark.read.parquet(os.path.join(sf0001, "query_log.parquet"))
    log.coalesce(1).write.parquet(feed)
    first = dedup_requests(spark, feed, None, out, ckpt).count()
    # every request is sent again in a new file; the restarted stream drops them all
    log.coalesce(1).write.mode("append").parquet(feed)
    again = dedup_requests(spark, feed, None, out, ckpt)
    assert again.count() == first == log.select("request_id").distinct().count()


def test_stream_upsert_with_restarts_equals_batch_load(spark, sf0001):
    base = run_dir(spark, "test-stream-upsert")
    feed = f"{base}/feed"
    stored = spark.read.parquet(os.path.join(sf0001, "stored_documents.parquet"))
    index, final = DocumentIndex(spark, base, "persons"), None
    index.put_table(stored)
    # each run stops once it has caught up; the next run resumes from the checkpoint
    for part in _parts(spark, sf0001, "person_batches", "seq", 3):
        part.coalesce(1).write.mode("append").parquet(feed)
        final = stream_documents(spark, feed, None, index, f"{base}/ckpt", key=["name", "birthday"], strategy="upsert")
    assert rows(final) == rows(documents.load_upsert(spark, sf0001))


def test_new_checkpoint_adds_its_rows_to_an_old_table(spark):
    # Persons invented for the test.
    base = run_dir(spark, "test-two-streams")
    index = DocumentIndex(spark, base, "persons")
    for feed, name in (("a", "Ann"), ("b", "Bo")):
        spark.createDataFrame([(name, 1)], "name string, seq long").write.parquet(f"{base}/{feed}")
        final = stream_documents(spark, f"{base}/{feed}", None, index, f"{base}/ckpt-{feed}", key=["name"])
    assert rows(final.select("_id")) == [("Ann",), ("Bo",)]


def test_stream_puts_later_put_wins_even_if_it_arrives_first(spark, sf0001):
    from keyloom.plans import cells as cell_jobs
    from keyloom.streaming.loads import stream_puts

    base = run_dir(spark, "test-stream-puts")
    feed = f"{base}/feed"
    puts = spark.read.parquet(os.path.join(sf0001, "kv_puts.parquet"))
    cut = puts.select(F.expr("percentile_approx(unix_micros(put_at), 0.5)")).first()[0]
    newer = puts.where(F.expr(f"unix_micros(put_at) > {cut}"))
    older = puts.where(F.expr(f"unix_micros(put_at) <= {cut}"))
    final = None
    # the newer half arrives first, then the older half; each run resumes from the checkpoint
    for part in (newer, older):
        part.coalesce(1).write.mode("append").parquet(feed)
        final = stream_puts(spark, feed, None, f"{base}/table", f"{base}/ckpt", row_key="rowkey", value="value",
                            put_at="put_at", family="column_family", qualifier="column_qualifier")
    assert rows(final) == rows(cell_jobs.kv_current(spark, sf0001))


def test_stream_hourly_restart_counts_each_request_once(spark, sf0001):
    from keyloom.plans import query_log as log_jobs
    from keyloom.streaming.query_log import hourly_counts

    base = run_dir(spark, "test-stream-hourly")
    feed = f"{base}/feed"
    log = spark.read.parquet(os.path.join(sf0001, "query_log.parquet"))
    first, second = log.randomSplit([0.5, 0.5], seed=7)
    final = None
    # the second delivery repeats the first one's requests (re-sends)
    for part in (first, second.unionByName(first)):
        part.coalesce(1).write.mode("append").parquet(feed)
        final = hourly_counts(spark, feed, None, f"{base}/tables", f"{base}/ckpt")
    rows_ = log_jobs.requests(spark, sf0001, "uid", "country", "sttime").withColumn("ts", log_jobs.request_time())
    expected = (
        rows_.where(F.col("ts").isNotNull())
        .groupBy(F.date_trunc("hour", "ts").alias("hour_start"), log_jobs.country_code(F.col("country")).alias("country"))
        .agg(F.count(F.lit(1)).alias("n_requests"), F.countDistinct("uid").alias("n_uids"))
    )
    assert rows(final) == rows(expected)
