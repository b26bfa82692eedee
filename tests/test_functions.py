"""Column functions on small rows built here, including odd ones."""

import datetime
import decimal

import pytest
from pyspark.sql import functions as F

from keyloom.functions.cells import cell_text
from keyloom.functions.keys import doc_id_composite, doc_id_composite_safe
from keyloom.functions.temporal import format_millis, parse_multi_format
from keyloom.functions.text import name_normal_form, ngram_terms, normal_form, standard_terms
from keyloom.sources.documents import check_index_name


def test_composite_id_matches_known_value(spark):
    df = spark.createDataFrame([("张强", datetime.datetime(1995, 2, 5))], "name string, birthday timestamp")
    got = df.select(doc_id_composite([F.col("name"), F.col("birthday")])).first()[0]
    assert got == "a494658889d0001f516ff69cb17afc95"


def test_composite_id_collides_without_separator_and_safe_form_does_not(spark):
    df = spark.createDataFrame([(1, 23), (12, 3)], "a long, b long")
    plain = [r[0] for r in df.select(doc_id_composite([F.col("a"), F.col("b")])).collect()]
    safe = [r[0] for r in df.select(doc_id_composite_safe([F.col("a"), F.col("b")])).collect()]
    assert plain == ["202cb962ac59075b964b07152d234b70"] * 2
    assert safe[0] != safe[1]


def test_composite_id_null_part(spark):
    df = spark.createDataFrame([("x", None)], "name string, birthday timestamp")
    assert df.select(doc_id_composite([F.col("name"), F.col("birthday")])).first()[0] is None
    assert df.select(doc_id_composite_safe([F.col("name"), F.col("birthday")])).first()[0] is not None


def test_format_millis_truncates_and_null_is_epoch(spark):
    df = spark.createDataFrame(
        [(None,), (datetime.datetime(2024, 1, 1, 0, 0, 7, 179975),)], "ts timestamp"
    )
    got = [r[0] for r in df.select(format_millis(F.col("ts"))).collect()]
    assert got == ["1970-01-01 00:00:00.000", "2024-01-01 00:00:07.179"]


@pytest.mark.parametrize(
    "text,expected",
    [
        ("1995-02-05", datetime.datetime(1995, 2, 5)),
        ("791942400000", datetime.datetime(1995, 2, 5)),
        ("1995-02-05 10:11:12", datetime.datetime(1995, 2, 5, 10, 11, 12)),
        ("1995-02-05 10:11:12.345", datetime.datetime(1995, 2, 5, 10, 11, 12, 345000)),
        ("-1000", datetime.datetime(1969, 12, 31, 23, 59, 59)),
        ("junk", None),
        ("1995-02-30", None),
        ("99999999999999999", None),
        (" 1995-02-05", None),
        ("1995-02-05 10:11:12.5", None),
        ("N/A", None),
        ("", None),
        (None, None),
    ],
)
def test_parse_multi_format(spark, text, expected):
    df = spark.createDataFrame([(text,)], "s string")
    assert df.select(parse_multi_format(F.col("s"))).first()[0] == expected


def test_parse_iso_only_when_asked(spark):
    df = spark.createDataFrame([("2024-03-05T10:00:00Z",), ("2024-03-05T18:00:00.5+08:00",)], "s string")
    assert [r[0] for r in df.select(parse_multi_format(F.col("s"))).collect()] == [None, None]
    got = [r[0] for r in df.select(parse_multi_format(F.col("s"), iso=True)).collect()]
    assert got == [datetime.datetime(2024, 3, 5, 10), datetime.datetime(2024, 3, 5, 10, 0, 0, 500000)]


def test_cell_text(spark):
    df = spark.createDataFrame(
        [(None, datetime.datetime(1969, 12, 31, 23, 59, 59, 999500), datetime.date(1995, 2, 5),
          decimal.Decimal(1), {"a": None, "b": "x"}, 7)],
        "s string, ts timestamp, d date, dec decimal(38,18), m map<string,string>, i int",
    )
    got = df.select(*[cell_text(F.col(f.name), f.dataType) for f in df.schema.fields]).first()
    assert list(got) == ["", "-1", "1995-02-05", "1.000000000000000000", '{"a":null,"b":"x"}', "7"]


def test_standard_terms(spark):
    df = spark.createDataFrame([("Café No.5 李墨竹1",), ("3.14",), ("",), (None,)], "t string")
    got = [r[0] for r in df.select(standard_terms(F.col("t"))).collect()]
    assert got == [["café", "no", "5", "李", "墨", "竹", "1"], ["3", "14"], [], None]


def test_ngram_terms(spark):
    df = spark.createDataFrame([("张强",), ("x",), ("",), ("a😀b",)], "t string")
    got = [sorted(r[0]) for r in df.select(ngram_terms(F.col("t"))).collect()]
    assert got == [sorted(["张", "强", "张强"]), ["x"], [], sorted(["a", "😀", "b", "a😀", "😀b"])]


def test_normal_forms(spark):
    # decomposed "é" (e + combining acute) and padded, upper-cased text
    df = spark.createDataFrame([("  Café   NO.5 ",), ("  ",)], "q string")
    got = [r[0] for r in df.select(normal_form(F.col("q"))).collect()]
    assert got == ["café no.5", ""]
    assert df.select(name_normal_form(F.col("q"))).first()[0] == "café   no.5"


def test_index_name_rules():
    assert check_index_name("Test") == "test"
    for bad in ["_x", "a b", "", "-a"]:
        with pytest.raises(ValueError):
            check_index_name(bad)


def test_nfc_composes_in_the_jvm(spark):
    from keyloom.functions.text import nfc

    # decomposed e + combining acute, and a NULL
    df = spark.createDataFrame([("Café",), (None,), ("가",)], "s string")
    out = df.select(nfc(F.col("s")).alias("n"), normal_form(F.col("s")).alias("q"))
    assert [tuple(r) for r in out.collect()] == [("Café", "café"), (None, None), ("가", "가")]
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "ArrowEvalPython" not in plan


def test_named_fields_are_read_as_dates(spark):
    from keyloom.functions.convert import type_dates

    df = spark.createDataFrame([("2024-02-29", "1000", "2024-02-30")], "a string, b string, c string")
    typed = type_dates(df, ["a", "b"])
    assert [f.dataType.simpleString() for f in typed.schema.fields] == ["timestamp", "timestamp", "string"]
    assert typed.selectExpr("cast(a as string)", "unix_millis(b)").first()[:] == ("2024-02-29 00:00:00", 1000)
    with pytest.raises(ValueError, match="missing"):
        type_dates(df, "d")
