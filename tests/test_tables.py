"""Table reads and writes: typed Parquet v2, schema report, partitions, nested lists, JSON lines."""

import json

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from keyloom.plans import cells, documents, tables
from keyloom.sources.nested import flatten_nested, rebuild_nested
from keyloom.sources.parquet import schema_report
from keyloom.session import run_dir

from helpers import rows


def test_typed_write_uses_v2_pages_and_rejects_null_required(spark, sf0001):
    out = tables.typed_persons(spark, sf0001)
    persons = spark.read.parquet(f"{sf0001}/person_batches.parquet").dropDuplicates(["seq"])
    good = persons.where(F.col("name").isNotNull() & F.col("age").isNotNull())
    assert out.count() == good.count()
    path = out.inputFiles()[0].replace("file://", "").replace("file:", "")
    meta = pq.ParquetFile(path).metadata
    encodings = {meta.row_group(0).column(i).path_in_schema: meta.row_group(0).column(i).encodings
                 for i in range(meta.num_columns)}
    assert list(encodings) == ["seq", "name", "birthday", "age", "description"]
    # the version 2 writer stores long columns with delta encoding; version 1 would use PLAIN
    assert "DELTA_BINARY_PACKED" in encodings["seq"]


def test_typed_write_refuses_rows(spark):
    from keyloom.sources.parquet import write_typed

    df = spark.createDataFrame([(1, "a", 3), (2, None, 4), (3, "c", None)], "seq long, name string, age int")
    schema = tables.PERSON_RECORD
    typed = df.select("seq", "name", F.lit(None).cast("date").alias("birthday"), "age",
                      F.lit(None).cast("string").alias("description"))
    out = run_dir(spark, "test-typed")
    rejects = write_typed(typed, schema, out, keep=("seq",))
    assert sorted(r["seq"] for r in rejects.collect()) == [2, 3]
    assert [r["seq"] for r in spark.read.parquet(out).collect()] == [1]


def test_schema_report_matches_spark_schema(spark, sf0001):
    path = f"{sf0001}/part_records.parquet"
    report = schema_report(spark, {"part_records": path}).orderBy("ordinal").collect()
    schema = spark.read.parquet(path).schema
    assert [r["name"] for r in report] == schema.names
    assert [r["type"] for r in report] == [f.dataType.simpleString() for f in schema.fields]


def test_partition_pruned_read_reads_one_folder(spark, sf0001):
    name = tables._partitioned_records(spark, sf0001)
    df = spark.table(name).where(F.col("part") == "p1")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "p1" in plan
    assert all("part=p1/" in f for f in df.inputFiles())
    original = spark.read.parquet(f"{sf0001}/part_records.parquet")
    assert rows(tables.partitioned_table(spark, sf0001)) == rows(original)
    assert rows(tables.pruned_partition(spark, sf0001)) == rows(original.where(F.col("part") == "p1"))


def test_nested_lists_flatten_and_rebuild(spark):
    # an empty outer list, an empty inner list, NULL fields and a re-sent record
    data = [
        ("r1", [("b1", [("c1",), ("c2",)]), ("b2", [])]),
        ("r2", []),
        ("r3", [(None, [(None,)])]),
        ("r1", [("b1", [("c1",), ("c2",)]), ("b2", [])]),
        (None, [("bx", [("cx",)])]),
    ]
    df = spark.createDataFrame(data, "a string, nestArray1 array<struct<b:string,nestArray2:array<struct<c:string>>>>")
    flat = flatten_nested(df)
    assert sorted(map(tuple, flat.where("a = 'r1'").collect())) == sorted(
        [("r1", 0, "b1", 0, "c1"), ("r1", 0, "b1", 1, "c2"), ("r1", 1, "b2", None, None)] * 2
    )
    assert [tuple(r) for r in flat.where("a = 'r2'").collect()] == [("r2", None, None, None, None)]
    rebuilt = rebuild_nested(flat)
    assert rows(rebuilt) == rows(df.where("a IS NOT NULL").dropDuplicates(["a"]))


def test_nested_rebuild_on_table(spark, sf0001):
    original = spark.read.parquet(f"{sf0001}/nest_records.parquet").where("a IS NOT NULL")
    rebuilt = tables.nested_rebuild(spark, sf0001)
    assert rows(rebuilt) == sorted(set(rows(original)), key=repr)


def test_document_json_lines_round_trip(spark, sf0001):
    sink = {r["_id"]: json.loads(r["doc"]) for r in documents.document_sink(spark, sf0001).collect()}
    docs = documents.load_replace(spark, sf0001)
    assert len(sink) == docs.count()
    for r in docs.limit(50).collect():
        d = r.asDict()
        expected = {k: v for k, v in d.items() if k != "_id" and v is not None and k != "updated_at"}
        got = {k: v for k, v in sink[d["_id"]].items() if k != "updated_at"}
        assert got == expected


def test_part_record_cells_json(spark, sf0001):
    got = cells.part_record_cells(spark, sf0001)
    assert got.count() == spark.read.parquet(f"{sf0001}/part_records.parquet").count() * 6
    strct = [r["value"] for r in got.where("qualifier = 'strct' AND value <> ''").limit(20).collect()]
    assert all(v.startswith("{") for v in strct)


def test_connector_pass_through_with_builtin_formats(spark):
    from keyloom.sources.cellstore import save_cells
    from keyloom.sources.documents import save_documents

    docs = spark.createDataFrame([("1", "a", 3), ("2", None, 4)], "_id string, name string, age int")
    out = run_dir(spark, "test-save-docs")
    save_documents(docs, "json", mode="overwrite", path=out, ignoreNullFields="false")
    assert rows(spark.read.schema(docs.schema).json(out)) == rows(docs)
    cells_df = spark.createDataFrame([("k", "uc", "a", "1")], "row_key string, family string, qualifier string, value string")
    out = run_dir(spark, "test-save-cells")
    save_cells(cells_df, "csv", mode="overwrite", path=out, header="true")
    assert rows(spark.read.option("header", "true").csv(out)) == rows(cells_df)


def test_query_log_documents_keep_every_row(spark, sf0001):
    from keyloom.plans import query_log

    got = query_log.query_log_documents(spark, sf0001)
    log = spark.read.parquet(f"{sf0001}/query_log.parquet")
    ids = [r["_id"] for r in got.select("_id").collect()]
    assert len(ids) == len(set(ids)) == log.count() and None not in ids
    expected = log.withColumn("sttime", query_log.request_time())
    assert got.columns == ["_id", *log.columns]
    assert rows(got.drop("_id")) == rows(expected)
