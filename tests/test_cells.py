"""Cells: the people rows, latest-put-wins and declared families."""

import datetime
import decimal

import pytest
from pyspark.sql import functions as F

from keyloom.operators.cells import cells_to_rows, collapse_versions, merge_puts, rows_to_cells
from keyloom.sources.cellstore import create_cell_table, read_cells, write_cells
from keyloom.plans.loads import load_cells
from keyloom.session import run_dir


def _people(spark):
    rows = [
        ("张强", datetime.datetime(1995, 2, 5), 1223, "我是好人！", decimal.Decimal(1)),
        ("李墨竹", datetime.datetime(1994, 3, 10), 24, "d2", decimal.Decimal(1)),
        ("李墨竹3", datetime.datetime(1994, 3, 10), 24, "d2", decimal.Decimal(1)),
        ("李墨竹1", datetime.datetime(1994, 3, 10), 24, "d2", decimal.Decimal(1)),
        ("李墨竹2", datetime.datetime(1994, 3, 10), 24, "d2", None),
    ]
    return spark.createDataFrame(
        rows, "name string, birthday timestamp, age int, description string, decimal decimal(38,18)"
    )


def test_people_give_twenty_cells(spark):
    cells = rows_to_cells(_people(spark), "name", None)
    assert cells.count() == 20
    first = {r["qualifier"]: r["value"] for r in cells.where(F.col("row_key") == "张强").collect()}
    assert first == {"birthday": "791942400000", "age": "1223", "description": "我是好人！",
                     "decimal": "1.000000000000000000"}
    assert cells.where((F.col("row_key") == "李墨竹2") & (F.col("qualifier") == "decimal")).first()["value"] == ""
    assert {r["family"] for r in cells.collect()} == {"uc"}


def test_latest_put_wins_and_unwritten_cells_survive(spark):
    stored = spark.createDataFrame(
        [("k", "uc", "a", "1", datetime.datetime(2020, 1, 1)), ("k", "uc", "a", "2", datetime.datetime(2021, 1, 1)),
         ("k", "uc", "b", "x", datetime.datetime(2020, 1, 1)), ("k", "meta", "a", "m", datetime.datetime(2020, 1, 1)),
         ("k", "uc", "c", "p", datetime.datetime(2022, 1, 1)), ("k", "uc", "c", "q", datetime.datetime(2022, 1, 1))],
        "row_key string, family string, qualifier string, value string, written_at timestamp",
    )
    current = {(r["family"], r["qualifier"]): r["value"] for r in collapse_versions(stored).collect()}
    assert current == {("uc", "a"): "2", ("uc", "b"): "x", ("meta", "a"): "m", ("uc", "c"): "q"}
    puts = spark.createDataFrame(
        [("k", "uc", "a", "3", 2), ("k", "uc", "a", "", 5), ("k", "uc", "d", "new", 1)],
        "row_key string, family string, qualifier string, value string, seq long",
    )
    merged = {(r["family"], r["qualifier"]): r["value"] for r in merge_puts(stored, puts, "seq").collect()}
    assert merged == {("uc", "a"): "", ("uc", "b"): "x", ("meta", "a"): "m", ("uc", "c"): "q", ("uc", "d"): "new"}


def test_cells_to_rows(spark):
    cells = spark.createDataFrame(
        [("k", "uc", "a", "1"), ("k", "meta", "b", "2"), ("j", "uc", "b", "3")],
        "row_key string, family string, qualifier string, value string",
    )
    got = {r["row_key"]: (r["a"], r["b"]) for r in cells_to_rows(cells, ["a", "b"]).collect()}
    assert got == {"k": ("1", None), "j": (None, "3")}


def test_undeclared_family_fails_and_table_keeps_families(spark):
    table = run_dir(spark, "test-cells")
    assert create_cell_table(spark, table, ["uc"]) == ["uc"]
    assert create_cell_table(spark, table, ["uc", "meta"]) == ["uc"]
    good = spark.createDataFrame([("k", "uc", "a", "1")], "row_key string, family string, qualifier string, value string")
    write_cells(good, table, ["uc"])
    assert [tuple(r) for r in read_cells(spark, table).collect()] == [("k", "uc", "a", "1")]
    bad = spark.createDataFrame([("k", "meta", "a", "1")], "row_key string, family string, qualifier string, value string")
    with pytest.raises(Exception):
        write_cells(bad, run_dir(spark, "test-cells-bad"), ["uc"])


def test_load_cells_rejects_empty_keys(spark):
    df = spark.createDataFrame([("", 1, "x"), (None, 2, "y"), ("k", 3, "z")], "name string, seq long, v string")
    table = run_dir(spark, "test-load-cells")
    cells, rejects = load_cells(spark, df, table, "name", order_by="seq")
    assert sorted(r["seq"] for r in rejects.collect()) == [1, 2]
    assert sorted((r["qualifier"], r["value"]) for r in read_cells(spark, table).collect()) == [("seq", "3"), ("v", "z")]


def test_decimal_cells_do_not_depend_on_ansi_mode(spark):
    from decimal import Decimal

    values = [Decimal("0"), Decimal("-0.000000000000000001"), Decimal("12345678901234567890.5"), None]
    df = spark.createDataFrame([(str(i), v) for i, v in enumerate(values)], "k string, v decimal(38,18)")
    expected = ["0.000000000000000000", "-0.000000000000000001", "12345678901234567890.500000000000000000", ""]
    try:
        for ansi in ("true", "false"):
            spark.conf.set("spark.sql.ansi.enabled", ansi)
            assert [r.value for r in rows_to_cells(df, "k").orderBy("row_key").collect()] == expected
    finally:
        spark.conf.set("spark.sql.ansi.enabled", "true")
