"""Histories and cross-store reports on small rows, all invented for the tests."""

import random

from pyspark.sql import functions as F

from keyloom.operators.history import version_history
from keyloom.operators.sessions import next_events
from keyloom.plans import persons
from keyloom.plans.stores import compare_stores, documents_from_cells

from helpers import rows


def test_history_does_not_depend_on_slices(spark):
    r = random.Random(1)
    table = [(r.choice("aab"), at, r.choice(["x", "x", "y", "", None])) for at in range(-40, 400) if r.random() < 0.6]
    found, last = {}, {}
    for key, at, value in table:
        if key not in last or last[key] != value:
            found.setdefault(key, []).append([at, None, 0, value])
            if len(found[key]) > 1:
                found[key][-2][1] = at
        found[key][-1][2] += 1
        last[key] = value
    expected = sorted((k, i, *v) for k, versions in found.items() for i, v in enumerate(versions, 1))
    df = spark.createDataFrame(table, "k string, at long, v string")
    for width in (3, 50, 1 << 20):
        got = version_history(df, "k", "at", F.struct("v"), ["v"], slice_width=width)
        assert sorted(map(tuple, got.collect())) == expected


def test_next_event_crosses_buckets_but_not_sessions(spark):
    events = [("u", 0, "a", "q1"), ("u", 0, "b", "q2"), ("u", 1000, "c", None), ("u", 2500, "d", "q3"), ("u", 4300, "e", "q4"), ("u", 6101, "f", "q5"), ("v", 10, "g", "q6")]
    df = spark.createDataFrame(events, "uid string, s long, id string, q string").withColumn("ts", F.timestamp_seconds("s"))
    assert rows(next_events(df, "uid", "ts", "id", "q")) == [("u", "q1", "q2"), ("u", "q2", "q3"), ("u", "q3", "q4")]


def test_documents_from_cells_lose_no_cell(spark):
    good = {"birthday": "-1", "age": "+7", "description": "d", "decimal": "1.50", "attrs": '{"a": "x\\"y", "b": null}', "nickname": ""}
    bad = {"birthday": "253402300800000", "age": "2147483648", "decimal": "1e5", "attrs": '{"a": 1}'}
    worse = {"birthday": "1.5", "age": " 7", "decimal": ".5", "attrs": '{"a": "x", "a": "y"}'}
    cells = [(key, "uc", q, v) for key, own in (("good", good), ("bad", bad), ("worse", worse)) for q, v in own.items()]
    cells += [("good", "uc", "seq", "9"), ("good", "meta", "age", "5"), ("good", "meta", "note", ""), ("long", "uc", "attrs", '{"a": "' + "xy\\n" * 20_000 + '"}')]
    found = {r._id: r for r in documents_from_cells(spark.createDataFrame(cells, "row_key string, family string, qualifier string, value string")).collect()}
    assert tuple(found["good"])[1:] == (
        "1969-12-31 23:59:59.999", 7, "d", 1.5, {"a": 'x"y', "b": None}, None, {"uc": {"seq": "9"}, "meta": {"age": "5", "note": None}}
    )
    for key, own in (("bad", bad), ("worse", worse)):
        assert tuple(found[key])[1:] == ("1970-01-01 00:00:00.000", None, None, None, None, None, {"uc": own})
    assert found["long"].attrs == {"a": "xy\n" * 20_000} and found["long"].other == {}


def test_compare_stores_with_shared_names_and_empty_values(spark):
    docs = [("1", "Ann", "1970-01-01 00:00:00.000", 5, None, 0.1), ("2", "Ann", None, None, "", None), ("3", None, None, None, None, None)]
    cells = [("Ann", "uc", "birthday", ""), ("Ann", "uc", "age", "05"), ("Ann", "uc", "description", ""), ("Ann", "uc", "decimal", "0.100000000000000000"), ("Ann", "meta", "age", "6"), ("Bo", "uc", "age", "x")]
    found = compare_stores(
        spark.createDataFrame(docs, "_id string, name string, birthday string, age int, description string, decimal double"),
        spark.createDataFrame(cells, "row_key string, family string, qualifier string, value string"),
    )
    status = {(r._id, r.field): r.status for r in found.collect()}
    assert status == {
        ("1", "birthday"): "equal", ("1", "age"): "equal", ("1", "description"): "equal", ("1", "decimal"): "equal",
        ("2", "birthday"): "equal", ("2", "age"): "different", ("2", "description"): "equal", ("2", "decimal"): "different",
        **{("3", f): "missing_cell" for f in ("birthday", "age", "description", "decimal")}, (None, "age"): "missing_document",
    }


def test_safe_ids_keep_colliding_persons_apart(spark, tmp_path):
    stored = [("9", "old", "1970-01-01 00:00:00.000", 1, None, 1.0, None, "crm", None)]
    # Name and birthday join to the same text, so both persons share their plain id.
    batch = [(1, 1, "x1", "995-01-01", 5), (1, 2, "x", "1995-01-01", 6), (1, 3, "x", None, 7)]
    spark.createDataFrame(stored, "_id string, name string, birthday string, age int, description string, decimal double, attrs map<string,string>, source string, updated_at timestamp").write.parquet(f"{tmp_path}/stored_documents.parquet")
    made = spark.createDataFrame(batch, "batch_no int, seq long, name string, birthday string, age int").selectExpr(
        "*", "cast(null as string) description", "cast(null as decimal(38,18)) decimal", "cast(null as map<string,string>) attrs"
    )
    made.write.parquet(f"{tmp_path}/person_batches.parquet")
    found = persons.upsert_with_safe_ids(spark, str(tmp_path)).collect()
    assert sorted((r.age, r.n_sharing) for r in found) == [(1, 1), (5, 2), (6, 2)]
    assert len({r._id for r in found}) == 3 and len({r.plain_id for r in found}) == 2
