"""Who a person was and is: record histories and golden records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.functions.keys import doc_id_composite, doc_id_composite_safe
from keyloom.functions.temporal import parse_multi_format
from keyloom.operators import merge as M
from keyloom.operators.history import version_history
from keyloom.plans.documents import DOCUMENT_COLUMNS, PERSON_KEY, keyed_persons, person_components, persons, stored_documents
from keyloom.plans.index import DocumentIndex
from keyloom.session import run_dir

PERSON_FIELDS = ["name", "birthday", "age", "description", "decimal", "attrs"]


def person_deliveries(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fields of every delivered person row that has an ``_id``, re-sends counted once."""
    return keyed_persons(spark, base_dir).select("_id", "seq", *PERSON_FIELDS).dropDuplicates(["seq"])


def person_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every version of every person's record, with the range of deliveries in which it
    was current. Maps are equal when they hold the same entries in any order."""
    comparable = [F.array_sort(F.map_entries("attrs")) if c == "attrs" else F.col(c) for c in PERSON_FIELDS]
    return version_history(person_deliveries(spark, base_dir), "_id", "seq", F.struct(*comparable), PERSON_FIELDS)


def golden_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """One record per person, merged over all ids that spelling variants and shared
    descriptions link. Each field holds its latest value in any of them."""
    clusters = person_components(spark, base_dir).select("_id", "cluster")
    rows = person_deliveries(spark, base_dir).join(clusters, "_id")
    members = rows.groupBy("cluster").agg(
        F.array_sort(F.collect_set("_id")).alias("ids"), F.array_sort(F.collect_set("name")).alias("names"), F.count("*").alias("n_rows")
    )
    merged = M.merge_upsert(None, rows.drop("_id").withColumnRenamed("cluster", "_id")).withColumnRenamed("_id", "cluster")
    return members.join(merged.drop("seq"), "cluster").select("cluster", "ids", "names", "n_rows", *PERSON_FIELDS)


def upsert_with_safe_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """The upsert load keyed on collision-free ids. ``plain_id`` is the id without
    separator, and ``n_sharing`` how many documents it would merge into one."""
    stored = stored_documents(spark, base_dir)
    parts = [F.col("name"), parse_multi_format(F.col("birthday"))]
    derived = F.coalesce(doc_id_composite(parts) == F.col("_id"), F.lit(False))
    moved = stored.withColumn("plain_id", F.col("_id")).withColumn("_id", F.when(derived, doc_id_composite_safe(parts)).otherwise(F.col("_id")))
    batch = persons(spark, base_dir).withColumn("plain_id", doc_id_composite([F.col(k) for k in PERSON_KEY]))
    index = DocumentIndex(spark, run_dir(spark, "persons-safe"), "persons")
    index.put_table(moved)
    index.load(batch, PERSON_KEY, "upsert", safe_ids=True)
    docs = index.documents().select(*DOCUMENT_COLUMNS, "plain_id")
    return docs.join(docs.groupBy("plain_id").agg(F.count("*").alias("n_sharing")), "plain_id").select(*DOCUMENT_COLUMNS, "plain_id", "n_sharing")


LEAST_AGE, MOST_AGE = 0, 130


def age_outliers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per origin and source: how many stored documents, and documents about to be
    loaded, have an impossible age. The outlying documents are written out for review."""
    stored = stored_documents(spark, base_dir).select(F.lit("stored").alias("origin"), "_id", "source", "age")
    latest = M.pick_one_per_key(keyed_persons(spark, base_dir).select("_id", "seq", "age"), "_id", "seq")
    docs = stored.unionByName(latest.select(F.lit("batch").alias("origin"), "_id", F.lit(None).cast("string").alias("source"), "age"))
    below, above = F.col("age") < LEAST_AGE, F.col("age") > MOST_AGE
    docs.where(below | above).write.parquet(run_dir(spark, "age-outliers"))
    return docs.groupBy("origin", "source").agg(
        F.count("*").alias("n_documents"), F.count(F.when(below, 1)).alias("n_below"), F.count(F.when(above, 1)).alias("n_above"),
        F.min("age").alias("min_age"), F.max("age").alias("max_age"),
    )
