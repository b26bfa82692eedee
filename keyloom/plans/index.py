"""Named, lasting document indexes.

An index is found again by its name. Every load adds a folder with the rows it
brought, and reading merges the folders by each load's conflict rule. A load
therefore costs as much as its batch, however large the index. Discarding the old
index is part of the same record, so it happens with the load or not at all.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.functions.convert import MAPPING_KEY
from keyloom.functions.keys import check_key_columns
from keyloom.functions.temporal import DATE_FORMATS
from keyloom.operators import merge as M
from keyloom.operators.terms import check_analyzed_fields
from keyloom.plans.loads import prepare_documents
from keyloom.sources.documents import check_index_name
from keyloom.sources.folders import Load, LoadFolders

APPEND = "append"
#: How a date field may be written: the readable text forms, or epoch milliseconds.
DATE_MAPPING_FORMAT = "||".join([*(text for _, text in DATE_FORMATS), "epoch_millis"])
MAPPING_SCHEMA = "field string, type string, format string, analyzer string"


def field_mappings(docs: DataFrame, analyzers: Mapping[str, Sequence[str]] | None = None) -> list[tuple]:
    """``(field, type, format, analyzer)`` of every field a load converts or analyses.
    An analysed field is text, with an exact ``<field>.keyword`` and one
    ``<field>.<analyzer>`` for each analyzer it names."""
    typed = {f.name: f.metadata[MAPPING_KEY] for f in docs.schema.fields if MAPPING_KEY in f.metadata}
    rows = [(name, kind, DATE_MAPPING_FORMAT if kind == "date" else None, None) for name, kind in typed.items()]
    for name, named in (analyzers or {}).items():
        rows += [(name, "text", None, None), (f"{name}.keyword", "keyword", None, None)]
        rows += [(f"{name}.{a}", "text", None, a) for a in dict.fromkeys(named) if a != "keyword"]
    return rows


class DocumentIndex:
    """The index ``name`` under the folder ``root``, which all machines share. Names are
    lower-cased. An index exists from its first load on. One load may run at a time."""

    def __init__(self, spark: SparkSession, root: str, name: str):
        self.spark, self.name = spark, check_index_name(name)
        self.folders = LoadFolders(spark, f"{root.rstrip('/')}/{self.name}")

    def put_table(self, docs: DataFrame, key: str = "table") -> None:
        """Make a finished document table (one row per ``_id``) the whole content.
        Nothing happens if ``key`` was loaded before."""
        if not self.folders.holds(key):
            self._store(docs, None, [], key, strategy=APPEND, discard=True)

    def load(
        self,
        batch: DataFrame,
        key: Sequence[str] = (),
        strategy: str | None = M.REPLACE,
        order_by: str = "seq",
        analyzers: Mapping[str, Sequence[str]] | None = None,
        discard: bool = False,
        load_key: str | None = None,
        series: str | None = None,
        safe_ids: bool = False,
    ) -> bool:
        """Load a batch under a conflict rule; with ``discard``, instead of the old
        content. All arguments are checked first, so a bad one leaves the index as it was.

        A ``load_key`` that was loaded before is skipped (the result is then False).
        A load comes after all earlier ones. Only loads of one ``series`` that follow
        each other are ordered by ``order_by`` across them, so its batches may arrive
        in any order. Without a key column every row is a new document. Rows with a
        NULL key part are written next to the load, as ``rejects``."""
        rule = M.resolve_strategy(strategy)
        key = list(key)
        check_key_columns(batch, key)
        if key and order_by not in batch.columns:
            raise ValueError(f"order column missing from the data: {order_by}")
        if analyzers:
            check_analyzed_fields(batch, analyzers)
        load_key = load_key or uuid.uuid4().hex
        if self.folders.holds(load_key):
            return False
        docs, rejects = prepare_documents(batch, key, safe_ids)
        mappings = field_mappings(docs, analyzers)
        if not key:
            rule, docs = APPEND, M.new_ids(docs, load_key)
        elif rule != M.UPSERT:  # an upsert needs all rows: each may hold fields the others lack
            docs = M.pick_one_per_key(docs, "_id", order_by, first=rule == M.SKIP)
        self._store(docs, rejects, mappings, load_key, strategy=rule, order_by=order_by, discard=discard, series=series or load_key)
        return True

    def _store(self, docs: DataFrame, rejects: DataFrame | None, mappings: list[tuple], load_key: str, **details) -> None:
        folder = self.folders.new_folder()
        docs.write.parquet(f"{folder}/documents")
        if rejects is not None:
            rejects.write.parquet(f"{folder}/rejects")
        self.folders.record(load_key, folder, mappings=mappings, **details)

    def _current(self) -> list[Load]:
        """The loads since the content was last discarded."""
        loads = self.folders.all()
        starts = [i for i, load in enumerate(loads) if load.details["discard"]]
        return loads[starts[-1] if starts else 0 :]

    def documents(self) -> DataFrame:
        """The index as it is now, one row per ``_id``."""
        loads = self._current()
        if not loads:
            raise ValueError(f"no such index: {self.name}")
        groups: list[tuple[dict, list[str]]] = []
        for load in loads:
            rule = {k: load.details.get(k) for k in ("strategy", "order_by", "series")}
            if not groups or groups[-1][0] != rule:
                groups.append((rule, []))
            groups[-1][1].append(f"{load.folder}/documents")
        merged = None
        for rule, paths in groups:
            new = self.spark.read.option("mergeSchema", len(paths) > 1).parquet(*paths)
            if rule["strategy"] != APPEND:
                merged = M.merge(merged, new, rule["strategy"], rule["order_by"])
            else:
                merged = new if merged is None else new.unionByName(merged, allowMissingColumns=True)
        return merged

    def rejects(self) -> DataFrame | None:
        """Rows that the current loads refused for their key."""
        found = [self.spark.read.parquet(f"{load.folder}/rejects") for load in self._current() if load.details.get("order_by") and load.details["strategy"] != APPEND]
        return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), found) if found else None

    def compact(self) -> None:
        """Write the merged documents as one table, which later reads start from. The
        field mappings and the keys of past loads stay. Worth doing after many loads."""
        mappings = [tuple(row) for row in self.mappings().collect()]
        self._store(self.documents(), None, mappings, uuid.uuid4().hex, strategy=APPEND, discard=True)

    def mappings(self) -> DataFrame:
        """``(field, type, format, analyzer)`` of every mapped field; of repeated ones the last load's."""
        latest = {row[0]: tuple(row) for load in self._current() for row in load.details["mappings"]}
        return self.spark.createDataFrame(list(latest.values()), MAPPING_SCHEMA)

    def mapped_fields(self) -> DataFrame:
        """The mappings with ``n_documents``, the documents whose field is not NULL. A
        sub-field counts as its parent. All fields are counted in one pass."""
        docs, mappings = self.documents(), self.mappings().collect()
        parent = {r["field"]: r["field"] if r["field"] in docs.columns else r["field"].rsplit(".", 1)[0] for r in mappings}
        names = sorted(set(parent.values()))
        counts = docs.agg(*[F.count(F.col(f"`{n}`")) for n in names]).first() if names else ()
        filled = dict(zip(names, counts))
        return self.spark.createDataFrame([(*r, filled[parent[r["field"]]]) for r in mappings], f"{MAPPING_SCHEMA}, n_documents long")
