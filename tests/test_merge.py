"""Conflict rules on the small stored/batch pair, plus load properties."""

import pytest
from pyspark.sql import functions as F

from keyloom.operators import merge as M
from keyloom.plans.loads import load_documents

STORED = [("1", "old", 10), ("2", "keep", 20)]
BATCH = [("1", "new", None, 1), ("3", "x", 30, 2), ("3", "y", None, 3)]


@pytest.fixture()
def pair(spark):
    old = spark.createDataFrame(STORED, "_id string, a string, b int")
    new = spark.createDataFrame(BATCH, "_id string, a string, b int, seq long")
    return old, new


def as_dict(df):
    return {r["_id"]: (r["a"], r["b"]) for r in df.collect()}


def test_skip(pair):
    old, new = pair
    assert as_dict(M.merge_skip(old, new)) == {"1": ("old", 10), "2": ("keep", 20), "3": ("x", 30)}


def test_replace(pair):
    old, new = pair
    assert as_dict(M.merge_replace(old, new)) == {"1": ("new", None), "2": ("keep", 20), "3": ("y", None)}


def test_upsert(pair):
    old, new = pair
    assert as_dict(M.merge_upsert(old, new)) == {"1": ("new", 10), "2": ("keep", 20), "3": ("y", 30)}


def test_recreate(pair):
    _, new = pair
    assert as_dict(M.merge_replace(None, new)) == {"1": ("new", None), "3": ("y", None)}


def test_append_keeps_every_row_with_unique_ids(pair):
    old, new = pair
    out = M.merge_append(old, new.drop("_id"))
    ids = [r["_id"] for r in out.collect()]
    assert len(ids) == 5 and len(set(ids)) == 5 and None not in ids


def test_unknown_strategy_raises():
    with pytest.raises(ValueError):
        M.resolve_strategy("merge")
    assert M.resolve_strategy(None) == "replace" and M.resolve_strategy("default") == "replace"


def test_upsert_merges_maps_by_key(spark):
    old = spark.createDataFrame([("1", {"a": "1", "b": "2"})], "_id string, m map<string,string>")
    new = spark.createDataFrame(
        [("1", {"b": "3", "c": "4"}, 1), ("1", None, 2), ("2", {}, 1), ("3", None, 1), ("1", {"a": None}, 3)],
        "_id string, m map<string,string>, seq long",
    )
    got = {r["_id"]: r["m"] for r in M.merge_upsert(old, new).collect()}
    assert got == {"1": {"a": None, "b": "3", "c": "4"}, "2": {}, "3": None}


def test_distinct_rows_with_maps(spark):
    df = spark.createDataFrame(
        [(1, {"a": "1"}), (1, {"a": "1"}), (1, {"a": "2"}), (2, None), (2, None)], "k int, m map<string,string>"
    )
    assert M.distinct_rows(df).count() == 3


def _people(spark):
    rows = [
        (1, 1, "张强", "1995-02-05 00:00:00", 1223, "我是好人！", "1"),
        (1, 2, "李墨竹", "1994-03-10 00:00:00", 24, "d2", "1"),
        (1, 2, "李墨竹", "1994-03-10 00:00:00", 24, "d2", "1"),
        (1, 3, "李墨竹1", "1994-03-10 00:00:00", 24, "d2", "1"),
        (2, 4, "李墨竹2", "1994-03-10 00:00:00", 24, "d2", "1"),
        (2, 5, "nobody", None, 3, None, None),
    ]
    df = spark.createDataFrame(
        rows, "batch_no int, seq long, name string, birthday string, age int, description string, decimal string"
    )
    return df.select(
        "batch_no", "seq", "name", F.to_timestamp("birthday").alias("birthday"), "age", "description",
        F.col("decimal").cast("decimal(38,18)").alias("decimal"),
    )


def test_people_load_under_skip(spark):
    load = load_documents(_people(spark), key=["name", "birthday"], strategy="skip", index_name="Test")
    docs = {r["_id"]: r for r in load.documents.collect()}
    assert len(docs) == 4
    first = docs["a494658889d0001f516ff69cb17afc95"]
    assert first["birthday"] == "1995-02-05 00:00:00.000" and first["decimal"] == 1.0
    assert [r["seq"] for r in load.rejects.collect()] == [5]


def test_load_argument_checks(spark):
    df = _people(spark)
    with pytest.raises(ValueError):
        load_documents(df, key=["name", "name"])
    with pytest.raises(ValueError):
        load_documents(df, key=["Name"])
    with pytest.raises(ValueError):
        load_documents(df, key=["name"], index_name="_bad")
    with pytest.raises(ValueError):
        load_documents(df, key=["name"], analyzers={"age": ["ngram"]})
    with pytest.raises(ValueError):
        load_documents(df, key=["name"], strategy="merge")


def test_loading_twice_changes_nothing(spark):
    batch = _people(spark)
    once = load_documents(batch, key=["name", "birthday"], strategy="replace").documents
    twice = load_documents(batch, existing=once, key=["name", "birthday"], strategy="replace").documents
    cols = [c for c in once.columns]
    assert sorted(map(tuple, once.select(*cols).drop("attrs").collect())) == sorted(
        map(tuple, twice.select(*cols).drop("attrs").collect())
    )


def test_two_batches_equal_their_union(spark):
    batch = _people(spark)
    first = batch.where("batch_no = 1")
    second = batch.where("batch_no = 2")
    step = load_documents(first, key=["name", "birthday"], strategy="upsert").documents
    stepwise = load_documents(second, existing=step, key=["name", "birthday"], strategy="upsert").documents
    whole = load_documents(batch, key=["name", "birthday"], strategy="upsert").documents
    assert sorted(map(tuple, stepwise.collect())) == sorted(map(tuple, whole.collect()))


def test_result_does_not_depend_on_partitioning(spark):
    batch = _people(spark)
    a = load_documents(batch.repartition(1), key=["name", "birthday"], strategy="replace").documents
    b = load_documents(batch.repartition(7), key=["name", "birthday"], strategy="replace").documents
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_upsert_merges_structs_field_by_field(spark):
    old = spark.createDataFrame([("1", ("a", "b"))], "_id string, s struct<A:string,B:string>")
    new = spark.createDataFrame(
        [("1", (None, "y"), 1), ("2", None, 1), ("3", ("p", None), 1), ("3", (None, "q"), 2)],
        "_id string, s struct<A:string,B:string>, seq long",
    )
    got = {r["_id"]: (tuple(r["s"]) if r["s"] is not None else None) for r in M.merge_upsert(old, new).collect()}
    assert got == {"1": ("a", "y"), "2": None, "3": ("p", "q")}


def test_normalised_fields_carry_their_mapping(spark):
    from keyloom.functions.convert import doc_normalize
    from keyloom.plans.index import field_mappings

    mappings = field_mappings(doc_normalize(_people(spark)))
    assert {name: kind for name, kind, _, _ in mappings} == {"birthday": "date", "decimal": "double"}


def test_append_load_keeps_every_row(spark, sf0001):
    import os

    from keyloom.functions.convert import doc_normalize
    from keyloom.plans import documents

    from helpers import rows

    got = documents.load_append(spark, sf0001)
    ids = [r["_id"] for r in got.select("_id").collect()]
    assert None not in ids and len(ids) == len(set(ids))
    stored = spark.read.parquet(os.path.join(sf0001, "stored_documents.parquet"))
    batch = doc_normalize(spark.read.parquet(os.path.join(sf0001, "person_batches.parquet")))
    expected = batch.unionByName(stored.drop("_id"), allowMissingColumns=True)
    assert rows(got.drop("_id")) == rows(expected.select(*[c for c in got.columns if c != "_id"]))
    kept = got.where(F.col("seq").isNull()).select("_id")
    assert rows(kept) == rows(stored.select("_id"))
