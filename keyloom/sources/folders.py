"""Tables that grow by whole folders, one for every load.

A load writes its rows to a folder of its own and records it last. Readers see only
recorded folders, so a load that stopped half way leaves nothing behind, and a load
that was recorded is never applied twice. The record holds one small row per load
and is written by one job at a time.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

LOG_SCHEMA = "number long, key string, folder string, details string"


def read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet dataset at ``path``, or None when there is none yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


@dataclass
class Load:
    """A recorded load: its place in the order of loads, its key and its folder."""

    number: int
    key: str
    folder: str
    details: dict = field(default_factory=dict)


class LoadFolders:
    """The recorded loads of the table at ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def all(self) -> list[Load]:
        log = read_or_none(self.spark, f"{self.root}/loads")
        rows = [] if log is None else log.select("number", "key", "folder", "details").collect()
        return [Load(r["number"], r["key"], f"{self.root}/{r['folder']}", json.loads(r["details"])) for r in sorted(rows)]

    def holds(self, key: str) -> bool:
        return any(load.key == key for load in self.all())

    def new_folder(self) -> str:
        """A folder no load has used, also no failed one."""
        return f"{self.root}/data/{uuid.uuid4().hex}"

    def record(self, key: str, folder: str, **details) -> None:
        """Make the rows in ``folder`` part of the table."""
        number = max((load.number for load in self.all()), default=0) + 1
        row = (number, key, folder.removeprefix(f"{self.root}/"), json.dumps(details))
        self.spark.createDataFrame([row], LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{self.root}/loads")
