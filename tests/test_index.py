"""Named indexes keep their content between loads and change it only as a whole.

All persons here are invented for the tests."""

import datetime
import decimal

import pytest

from keyloom.plans.index import DATE_MAPPING_FORMAT, DocumentIndex
from keyloom.session import run_dir

from helpers import rows

BORN = datetime.datetime(1990, 1, 2)
SCHEMA = "name string, birthday timestamp, description string, decimal decimal(38,18), seq long"


def people(spark, *persons):
    return spark.createDataFrame([(n, b, d, decimal.Decimal("1.5"), s) for n, b, d, s in persons], SCHEMA)


@pytest.fixture
def index(spark):
    made = DocumentIndex(spark, run_dir(spark, "test-index"), "People")
    made.put_table(spark.createDataFrame([("Ann", "stored", 1), ("Old", "stored", 2)], "_id string, description string, age int"))
    return made


def texts(index):
    return rows(index.documents().select("_id", "description"))


def test_index_lasts_under_its_lower_case_name(spark, index):
    root = index.folders.root.rsplit("/", 1)[0]
    index.load(people(spark, ("Ann", BORN, "new", 1), ("Ann", BORN, "newer", 2), (None, BORN, "x", 3)), ["name"])
    again = DocumentIndex(spark, root, "pEOPLE")
    assert texts(again) == [("Ann", "newer"), ("Old", "stored")]
    assert [r.seq for r in again.rejects().collect()] == [3]
    with pytest.raises(ValueError, match="no such index"):
        DocumentIndex(spark, root, "other").documents()


def test_recreating_replaces_all_old_content(spark, index):
    index.load(people(spark, ("Bo", BORN, "first", 1)), ["name"], discard=True)
    assert texts(index) == [("Bo", "first")]
    index.load(people(spark, ("Bo", BORN, "late", 0), ("Cy", BORN, "first", 5), ("Cy", BORN, "second", 6)), ["name"], "skip")
    assert texts(index) == [("Bo", "first"), ("Cy", "first")]


@pytest.mark.parametrize(
    "bad", [{"strategy": "replce"}, {"key": ["nmae"]}, {"key": ["name", "name"]}, {"order_by": "sq"}, {"analyzers": {"seq": ["ngram"]}}, {"analyzers": {"name": ["none"]}}]
)
def test_bad_arguments_leave_the_index_as_it_was(spark, index, bad):
    before = texts(index)
    with pytest.raises(ValueError):
        index.load(people(spark, ("Bo", BORN, "x", 1)), **({"key": ["name"], "discard": True} | bad))
    with pytest.raises(ValueError):
        DocumentIndex(spark, index.folders.root, "no spaces")
    assert texts(index) == before and len(index.folders.all()) == 1


def test_failed_write_leaves_the_index_as_it_was(spark, index):
    from pyspark.sql import functions as F

    broken = people(spark, ("Bo", BORN, "x", 1)).withColumn("description", F.raise_error(F.lit("made to fail")).cast("string"))
    with pytest.raises(Exception, match="made to fail"):
        index.load(broken, ["name"], discard=True)
    assert texts(index) == [("Ann", "stored"), ("Old", "stored")]


def test_later_load_wins_whatever_its_order_values(spark, index):
    index.load(people(spark, ("Ann", BORN, "first load", 9)), ["name"])
    index.load(people(spark, ("Ann", BORN, "second load", 1)), ["name"])
    assert texts(index) == [("Ann", "second load"), ("Old", "stored")]
    index.load(people(spark, ("Ann", BORN, None, 1)), ["name"], "upsert")
    assert texts(index) == [("Ann", "second load"), ("Old", "stored")]


def test_keyless_rows_are_new_documents_and_compacting_keeps_all(spark, index):
    index.load(people(spark, ("Ann", BORN, "x", 1), ("Ann", BORN, "x", 1)), load_key="a")
    assert not index.load(people(spark, ("Ann", BORN, "x", 1)), load_key="a")
    before = rows(index.documents())
    mappings = rows(index.mappings())
    index.compact()
    assert rows(index.documents()) == before and len(before) == 4 and rows(index.mappings()) == mappings
    assert not index.load(people(spark, ("Ann", BORN, "x", 1)), load_key="a")


@pytest.mark.parametrize("strategy", ["replace", "skip", "upsert"])
def test_mappings_are_kept_with_the_index(spark, index, strategy):
    batch = people(spark, ("Ann", None, "new", 1), ("Bo", BORN, None, 2))
    index.load(batch, ["name"], strategy, analyzers={"name": ["ngram"], "description": ["standard", "keyword"]})
    found = {r.field: r[1:] for r in DocumentIndex(spark, index.folders.root.rsplit("/", 1)[0], "people").mapped_fields().collect()}
    n = 1 if strategy == "skip" else 2  # a load that skips Ann leaves that document as it was stored
    named = {"replace": 2, "skip": 1, "upsert": 2}[strategy]
    assert found == {
        "birthday": ("date", DATE_MAPPING_FORMAT, None, n),
        "decimal": ("double", None, None, n),
        "name": ("text", None, None, named),
        "name.keyword": ("keyword", None, None, named),
        "name.ngram": ("text", None, "ngram", named),
        "description": ("text", None, None, 2),
        "description.keyword": ("keyword", None, None, 2),
        "description.standard": ("text", None, "standard", 2),
    }
