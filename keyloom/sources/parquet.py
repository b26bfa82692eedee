"""Parquet datasets: scan, overwrite, typed write and footer schema report."""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyloom.session import ship_package


def parquet_scan(spark: SparkSession, path: str) -> DataFrame:
    """Read a dataset with its stored schema."""
    return spark.read.parquet(path)


def parquet_overwrite(df: DataFrame, path: str) -> None:
    """Write ``df`` as the dataset at ``path``, replacing whatever it held."""
    df.write.mode("overwrite").parquet(path)


def required_violation(schema: T.StructType) -> object:
    """Column true when a field declared required (not nullable) is NULL."""
    checks = [F.col(f"`{f.name}`").isNull() for f in schema.fields if not f.nullable]
    out = F.lit(False)
    for c in checks:
        out = out | c
    return out


def write_typed(
    df: DataFrame, schema: T.StructType, path: str, keep: tuple[str, ...] = (), writer_version: str = "v2"
) -> DataFrame:
    """Write rows that satisfy a declared schema as Parquet ``writer_version``
    files; return the rows refused because a required field is NULL.

    ``df`` must already be cast to ``schema`` (plus ``keep`` columns such as an
    identity). Spark stores every column as optional, so required fields are
    enforced here, and a NULL that still reaches the writer fails the job.
    """
    bad = required_violation(schema)
    good = df.where(~bad)
    guarded = good.select(
        *[F.col(f"`{k}`") for k in keep],
        *[
            (
                F.col(f"`{f.name}`")
                if f.nullable
                else F.coalesce(
                    F.col(f"`{f.name}`"),
                    F.raise_error(F.lit(f"required field {f.name} is NULL")).cast(f.dataType),
                ).alias(f.name)
            )
            for f in schema.fields
        ],
    )
    guarded.write.mode("overwrite").option("parquet.writer.version", writer_version).parquet(path)
    return df.where(bad)


# Spark SQL type names of Parquet/Arrow primitive types.
_ARROW_NAMES = {
    "bool": "boolean",
    "int8": "tinyint",
    "int16": "smallint",
    "int32": "int",
    "int64": "bigint",
    "uint8": "smallint",
    "uint16": "int",
    "uint32": "bigint",
    "float": "float",
    "halffloat": "float",
    "double": "double",
    "string": "string",
    "large_string": "string",
    "binary": "binary",
    "large_binary": "binary",
    "date32": "date",
    "date64": "date",
    "null": "void",
}


def arrow_type_ddl(t) -> str:
    """Spark SQL DDL name of an Arrow type read from a Parquet footer."""
    import pyarrow as pa

    if pa.types.is_map(t):
        return f"map<{arrow_type_ddl(t.key_type)},{arrow_type_ddl(t.item_type)}>"
    if pa.types.is_list(t) or pa.types.is_large_list(t):
        return f"array<{arrow_type_ddl(t.value_type)}>"
    if pa.types.is_struct(t):
        inner = ",".join(f"{t.field(i).name}:{arrow_type_ddl(t.field(i).type)}" for i in range(t.num_fields))
        return f"struct<{inner}>"
    if pa.types.is_timestamp(t):
        return "timestamp" if t.tz is not None else "timestamp_ntz"
    if pa.types.is_decimal(t):
        return f"decimal({t.precision},{t.scale})"
    if pa.types.is_fixed_size_binary(t):
        return "binary"
    return _ARROW_NAMES.get(str(t), str(t))


REPORT_SCHEMA = "dataset string, path string, ordinal int, name string, type string, nullable boolean"


def _open_path(path: str):
    """pyarrow file system and path for a file URI listed by Spark."""
    import urllib.parse

    import pyarrow.fs as pafs

    if path.startswith("file:"):
        local = urllib.parse.unquote(urllib.parse.urlparse(path).path)
        return pafs.LocalFileSystem(), local
    return pafs.FileSystem.from_uri(path)


def _footer_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    import json

    import pyarrow.parquet as pq
    from pyspark.sql.types import StructType

    for batch in batches:
        out = []
        for dataset, path in zip(batch["dataset"], batch["path"]):
            fs, local = _open_path(path)
            schema = pq.read_schema(local, filesystem=fs)
            # Spark notes its own schema, which tells timestamps with and without a zone apart.
            noted = (schema.metadata or {}).get(b"org.apache.spark.sql.parquet.row.metadata")
            spark_types = {f.name: f.dataType.simpleString() for f in StructType.fromJson(json.loads(noted))} if noted else {}
            for i, field in enumerate(schema):
                kind = spark_types.get(field.name) or arrow_type_ddl(field.type)
                out.append((dataset, path, i, field.name, kind, field.nullable))
        yield pd.DataFrame(out, columns=["dataset", "path", "ordinal", "name", "type", "nullable"])


def schema_report(spark: SparkSession, datasets: Mapping[str, str]) -> DataFrame:
    """One row per (file, top-level column) of every Parquet file of the given
    datasets (name -> path). Files are listed by Spark and only their footers
    are read, in parallel tasks; file contents are never loaded."""
    ship_package(spark)
    listed = None
    for name, path in datasets.items():
        files = (
            spark.read.format("binaryFile")
            .option("pathGlobFilter", "*.parquet")
            .option("recursiveFileLookup", "true")
            .load(path)
            .select(F.lit(name).alias("dataset"), "path")
        )
        listed = files if listed is None else listed.unionByName(files)
    return listed.repartition(F.col("path")).mapInPandas(_footer_rows, REPORT_SCHEMA)
