"""Parquet and catalog jobs: scans, overwrites, typed writes, schema reports,
nested and partitioned tables and nested-list round trips."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyloom.functions.convert import date_suffix_typing
from keyloom.session import read_table, run_dir, use_utc
from keyloom.sources.catalog import load_nested_table, read_partition, write_partitioned_table
from keyloom.sources.nested import flatten_nested, rebuild_nested, with_record_id
from keyloom.sources.parquet import parquet_overwrite, parquet_scan, schema_report, write_typed

# Declared schema of a typed person record: name and age are required.
PERSON_RECORD = T.StructType(
    [
        T.StructField("name", T.StringType(), nullable=False),
        T.StructField("birthday", T.DateType(), nullable=True),
        T.StructField("age", T.IntegerType(), nullable=False),
        T.StructField("description", T.StringType(), nullable=True),
    ]
)

REPORTED_TABLES = [
    "query_log", "person_batches", "stored_documents", "stored_cells", "kv_puts", "part_records", "nest_records",
]


def scan_query_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """The query log as stored."""
    return parquet_scan(spark, f"{base_dir.rstrip('/')}/query_log.parquet")


def overwrite_persons(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Write the person rows as the dataset at ``target``, replacing whatever
    it held, and read it back."""
    target = target or run_dir(spark, "persons-overwrite")
    parquet_overwrite(read_table(spark, base_dir, "person_batches"), target)
    return spark.read.parquet(target)


def typed_persons(spark: SparkSession, base_dir: str) -> DataFrame:
    """Person records under the declared schema in Parquet v2; rows with a NULL
    required field go to a reject output."""
    use_utc(spark)
    rows = read_table(spark, base_dir, "person_batches").dropDuplicates(["seq"])
    typed = rows.select("seq", *[
        (F.to_date(F.col("birthday")) if f.name == "birthday" else F.col(f.name)).cast(f.dataType).alias(f.name)
        for f in PERSON_RECORD.fields
    ])
    out = run_dir(spark, "persons-typed")
    rejects = write_typed(typed, PERSON_RECORD, f"{out}/records", keep=("seq",))
    rejects.write.parquet(f"{out}/rejects")
    return spark.read.parquet(f"{out}/records")


def report_schemas(spark: SparkSession, base_dir: str) -> DataFrame:
    """Footer schema of every file of the loader's input tables."""
    base = base_dir.rstrip("/")
    return schema_report(spark, {t: f"{base}/{t}.parquet" for t in REPORTED_TABLES})


def _table_name(prefix: str) -> str:
    return f"{prefix}_{uuid.uuid4().hex[:10]}"


def nested_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Create the query log catalog table if absent, insert the log, read back."""
    log = read_table(spark, base_dir, "query_log")
    return load_nested_table(spark, log, _table_name("query_log"), run_dir(spark, "table-query-log"))


def _partitioned_records(spark: SparkSession, base_dir: str) -> str:
    records = read_table(spark, base_dir, "part_records")
    name = _table_name("part_records")
    write_partitioned_table(records, name, "part", run_dir(spark, "table-part-records"))
    return name


def partitioned_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The record table written partitioned by part and read back."""
    name = _partitioned_records(spark, base_dir)
    columns = read_table(spark, base_dir, "part_records").columns
    return spark.table(name).select(*columns)


def pruned_partition(spark: SparkSession, base_dir: str) -> DataFrame:
    """Partition p1 of the partitioned record table, read with pruning."""
    name = _partitioned_records(spark, base_dir)
    columns = read_table(spark, base_dir, "part_records").columns
    return read_partition(spark, name, "part", "p1").select(*columns)


def nested_roundtrip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the nested records, read them back and flatten them."""
    out = run_dir(spark, "nested-records")
    read_table(spark, base_dir, "nest_records").write.parquet(out)
    return flatten_nested(spark.read.parquet(out))


def nested_rebuild(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flatten the stored records with a record id carried along, then group
    them back; records that share a name but differ stay apart."""
    out = run_dir(spark, "nested-records")
    read_table(spark, base_dir, "nest_records").write.parquet(out)
    return rebuild_nested(flatten_nested(with_record_id(spark.read.parquet(out))))


def part_record_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    """The record table with its *__date columns read as timestamps."""
    use_utc(spark)
    return date_suffix_typing(read_table(spark, base_dir, "part_records"))
