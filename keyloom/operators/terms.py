"""Term tables: ``(_id, field, analyzer, term, tf)`` from analysed string fields."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyloom.functions.text import ANALYZERS

# Analyzers every analysed field gets besides the ones it names.
DEFAULT_ANALYZERS = ("keyword", "standard")


def check_analyzed_fields(df: DataFrame, spec: Mapping[str, Sequence[str]]) -> None:
    """Analysed fields must exist, be strings and have an allowed name; analyzer
    names must be registered. Raises before any output is produced."""
    missing = [f for f in spec if f not in df.columns]
    if missing:
        raise ValueError(f"analysed columns missing: {missing}")
    types = {f.name: f.dataType for f in df.schema.fields}
    not_text = [f for f in spec if not isinstance(types[f], T.StringType)]
    if not_text:
        raise ValueError(f"analysed columns must be strings: {not_text}")
    bad_names = [f for f in spec if f.startswith(".") or ":" in f or "," in f]
    if bad_names:
        raise ValueError(f"analysed column names may not start with '.' or hold ':' or ',': {bad_names}")
    unknown = sorted({a for names in spec.values() for a in names if a not in ANALYZERS})
    if unknown:
        raise ValueError(f"unknown analyzers: {unknown}")


def full_spec(spec: Mapping[str, Sequence[str]], defaults: Sequence[str] = DEFAULT_ANALYZERS):
    """Each field's analyzers: the defaults first, then its named ones, once each."""
    out: dict[str, list[str]] = {}
    for field, names in spec.items():
        chosen = list(defaults)
        for n in names:
            if n not in chosen:
                chosen.append(n)
        out[field] = chosen
    return out


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, where ``value`` is computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def _counted(field: str, analyzer: str, terms: Column) -> Column:
    """Each different term of the array with its count: equal terms of the sorted array
    lie together, so a count is the way to where the next term starts."""

    def runs(ordered: Column) -> Column:
        size = F.size(ordered)
        places = F.when(size > 0, F.sequence(F.lit(0), size - 1)).otherwise(F.array().cast("array<int>"))
        starts = F.filter(places, lambda i: (i == 0) | (F.get(ordered, i) != F.get(ordered, i - 1)))
        return _with(starts, lambda at: F.transform(at, lambda i, k: F.struct(
            F.lit(field).alias("field"), F.lit(analyzer).alias("analyzer"), F.get(ordered, i).alias("term"),
            (F.coalesce(F.get(at, k + 1), size) - i).cast("long").alias("tf"),
        )))

    return _with(F.array_sort(terms), runs)


def term_table(
    docs: DataFrame,
    spec: Mapping[str, Sequence[str]],
    id_col: str = "_id",
    defaults: Sequence[str] = DEFAULT_ANALYZERS,
) -> DataFrame:
    """Term counts per document, field, analyzer and term.

    The texts of an id are brought together, one row per id, and their terms are
    counted within the row. A task therefore holds the terms of one document at a
    time, and texts are shuffled, not their many terms.
    """
    check_analyzed_fields(docs, spec)
    texts = docs.groupBy(F.col(f"`{id_col}`").alias(id_col)).agg(
        *[F.collect_list(f"`{field}`").alias(f"__{i}") for i, field in enumerate(spec)]
    )
    counted = [
        _counted(field, name, F.flatten(F.transform(f"__{i}", lambda text: ANALYZERS[name](text))))
        for i, (field, analyzers) in enumerate(full_spec(spec, defaults).items())
        for name in analyzers
    ]
    return texts.select(F.col(f"`{id_col}`"), F.explode(F.concat(*counted)).alias("t")).select(
        F.col(f"`{id_col}`"), "t.field", "t.analyzer", "t.term", "t.tf"
    )


def single_analyzer_terms(docs: DataFrame, field: str, analyzer: str, id_col: str = "_id") -> DataFrame:
    """``(id, term, tf)`` for one field under one analyzer."""
    terms = ANALYZERS[analyzer](F.col(f"`{field}`"))
    return (
        docs.select(F.col(f"`{id_col}`").alias(id_col), F.explode(terms).alias("term"))
        .groupBy(id_col, "term")
        .agg(F.count(F.lit(1)).alias("tf"))
    )


def document_frequency(terms: DataFrame, id_col: str = "_id") -> DataFrame:
    """Per field, analyzer and term: documents holding it and total occurrences.
    Each (id, field, analyzer, term) row is already unique, so df is a count."""
    return terms.groupBy("field", "analyzer", "term").agg(
        F.count(F.lit(1)).alias("df"), F.sum("tf").cast("long").alias("total_tf")
    )
