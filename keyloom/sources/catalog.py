"""Catalog tables with nested and partitioned layouts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _ddl_columns(df: DataFrame) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)


def create_table_if_absent(spark: SparkSession, name: str, like: DataFrame, location: str) -> None:
    """Create a Parquet catalog table with ``like``'s columns if it does not exist;
    an existing table is kept as it is."""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({_ddl_columns(like)}) USING parquet LOCATION '{location}'"
    )


def load_nested_table(spark: SparkSession, df: DataFrame, name: str, location: str) -> DataFrame:
    """Create the table if absent, insert every row (by position, as
    ``INSERT INTO``) and read the table back. Maps and arrays pass unchanged."""
    create_table_if_absent(spark, name, df, location)
    table_cols = spark.table(name).columns
    df.select(*[f"`{c}`" for c in table_cols]).write.insertInto(name)
    return spark.table(name)


def write_partitioned_table(
    df: DataFrame, name: str, partition_col: str, location: str, mode: str = "overwrite"
) -> None:
    """Write a Parquet catalog table with one folder per distinct value of
    ``partition_col``; a NULL value gets the default partition. Rows are
    clustered by the partition value first so each task writes few folders, and
    a very large partition is written by several tasks."""
    (
        df.hint("rebalance", partition_col)
        .write.mode(mode)
        .format("parquet")
        .partitionBy(partition_col)
        .option("path", location)
        .saveAsTable(name)
    )


def read_partition(spark: SparkSession, name: str, partition_col: str, value: str) -> DataFrame:
    """Rows of one partition; the equality on the partition column prunes folders
    at planning time (case-sensitive, so 'P1' is not 'p1')."""
    from pyspark.sql import functions as F

    return spark.table(name).where(F.col(partition_col) == F.lit(value))
