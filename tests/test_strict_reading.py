import datetime

import pytest
from pyspark.sql import functions as F

from keyloom.functions.temporal import parse_multi_format
from keyloom.operators.graph import connected_components, star_edges
from keyloom.session import run_dir
from keyloom.sources.documents import check_index_name, read_json_lines, write_json_lines
from keyloom.sources.parquet import schema_report


def test_times_fit_the_whole_string(spark):
    texts = ["1714176000000\n", "2024-04-27\n", "2024-04-27 00:00:00.000\n", "2024-04-27T00:00:00+08", "2024-04-27T00:00:00Z"]
    table = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_multi_format(F.col("t"), iso=True).cast("string"))
    assert [r[0] for r in table.collect()] == [None, None, None, "2024-04-26 16:00:00", "2024-04-27 00:00:00"]


def test_json_lines_keep_microseconds(spark):
    docs = spark.createDataFrame([("a", datetime.datetime(2024, 4, 27, 1, 2, 3, 123456))], "_id string, at timestamp")
    path = run_dir(spark, "test-json")
    write_json_lines(docs, path)
    assert read_json_lines(spark, path, docs.schema).collect() == docs.collect()


def test_index_name_must_not_end_in_a_line_break():
    assert check_index_name("People") == "people"
    with pytest.raises(ValueError):
        check_index_name("people\n")


def test_schema_report_tells_timestamps_apart(spark):
    path = run_dir(spark, "test-schema")
    spark.sql("SELECT timestamp'2024-04-27' AS a, timestamp_ntz'2024-04-27' AS b, 1L AS c, array(map('k', 1)) AS d").write.parquet(path)
    report = schema_report(spark, {"x": path}).orderBy("ordinal").collect()
    assert [r.type for r in report] == ["timestamp", "timestamp_ntz", "bigint", "array<map<string,int>>"]


def test_components_of_a_long_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(100, 160)] + [(0, i) for i in range(1, 50)]
    edges = spark.createDataFrame(chain, "src long, dst long")
    nodes = spark.createDataFrame([(999,), (100,)], "node long")
    found = {r.node: r.component for r in connected_components(nodes, edges).collect()}
    assert found == {999: 999} | {i: 100 for i in range(100, 161)} | {i: 0 for i in range(50)}
    members = spark.createDataFrame([("g", 3), ("g", 1), ("g", 2), ("h", 9), ("h", None)], "g string, node long")
    assert sorted((r.src, r.dst) for r in star_edges(members, ["g"]).collect()) == [(2, 1), (3, 1)]
