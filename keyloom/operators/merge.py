"""Keyed merges of a batch into a document table.

``old`` is the table before the load and ``new`` the batch, both carrying
``_id``. Every rule is a grouping on ``_id`` (partial aggregation keeps a hot
id cheap) followed by an anti-join or union on the same key, so the batch side
is shuffled once and its partitioning is reused by the join.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

REPLACE, SKIP, UPSERT = "replace", "skip", "upsert"
_ALIASES = {None: REPLACE, "default": REPLACE, REPLACE: REPLACE, SKIP: SKIP, UPSERT: UPSERT}


def resolve_strategy(strategy: str | None) -> str:
    """Canonical rule name; ``None`` and ``default`` mean replace, anything unknown raises."""
    try:
        return _ALIASES[strategy.lower() if isinstance(strategy, str) else strategy]
    except KeyError:
        raise ValueError(
            f"unknown strategy {strategy!r}: use replace (or default / None), skip or upsert"
        ) from None


def _comparable(df: DataFrame, name: str) -> Column:
    """A hashable, orderable stand-in for a column (maps become entry lists)."""
    c = F.col(f"`{name}`")
    dtype = df.schema[name].dataType
    return F.map_entries(c) if isinstance(dtype, T.MapType) else c


def row_fingerprint(df: DataFrame) -> Column:
    """A hash of the whole row, used only to break ties between different rows
    that share an id and an order value, so the winner does not depend on task
    timing."""
    return F.xxhash64(*[_comparable(df, c) for c in df.columns])


def pick_one_per_key(
    df: DataFrame,
    key: str | Sequence[str],
    order: str | Sequence[str],
    first: bool = False,
    tie_break: bool = False,
) -> DataFrame:
    """One row per key: the row with the greatest (or, with ``first``, smallest)
    order. ``max_by``/``min_by`` aggregate partially before the shuffle, so a key
    holding a large share of the rows never gathers in one task.

    When different rows can share a key and an order value, ``tie_break`` adds
    a hash of the whole row to the order so the winner never depends on task
    timing. Loads order by a delivery sequence where equal values mean
    identical rows, so they leave it off."""
    keys = [key] if isinstance(key, str) else list(key)
    orders = [order] if isinstance(order, str) else list(order)
    others = [c for c in df.columns if c not in keys]
    packed = F.struct(*[F.col(f"`{c}`") for c in others])
    ranking = [F.col(f"`{o}`") for o in orders]
    if tie_break:
        ranking.append(row_fingerprint(df))
    by = ranking[0] if len(ranking) == 1 else F.struct(*ranking)
    pick = F.min_by if first else F.max_by
    return (
        df.groupBy(*keys)
        .agg(pick(packed, by).alias("__row"))
        .select(*keys, *[F.col("__row")[c].alias(c) for c in others])
    )


def distinct_rows(df: DataFrame) -> DataFrame:
    """Rows equal in every column collapse to one. Map columns compare by their
    entries in order (``distinct`` alone rejects maps)."""
    maps = [f.name for f in df.schema.fields if isinstance(f.dataType, T.MapType)]
    rows = df.select(*[_comparable(df, c).alias(c) for c in df.columns]).distinct()
    return rows.select(*[F.map_from_entries(F.col(f"`{c}`")).alias(c) if c in maps else F.col(f"`{c}`") for c in df.columns])


def _union(new_part: DataFrame, old_part: DataFrame | None) -> DataFrame:
    if old_part is None:
        return new_part
    return new_part.unionByName(old_part, allowMissingColumns=True)


def merge_replace(old: DataFrame | None, new: DataFrame, order: str = "seq") -> DataFrame:
    """A new document replaces the stored one whole; the latest batch row of an
    id wins. Stored ids the batch does not carry keep their row."""
    latest = pick_one_per_key(new, "_id", order)
    if old is None:
        return latest
    kept = old.join(latest.select("_id"), "_id", "left_anti")
    return _union(latest, kept)


def skip_additions(old: DataFrame | None, new: DataFrame, order: str = "seq") -> DataFrame:
    """The documents a skip load adds: the first batch row of every id the
    table does not hold yet."""
    first = pick_one_per_key(new, "_id", order, first=True)
    if old is None:
        return first
    return first.join(old.select("_id"), "_id", "left_anti")


def merge_skip(old: DataFrame | None, new: DataFrame, order: str = "seq") -> DataFrame:
    """Ids already stored keep their document; a new id takes its first batch
    row. Exact duplicate rows of the batch are removed first."""
    return _union(skip_additions(old, distinct_rows(new), order), old)


def _fold_maps(new: DataFrame, order: str, map_cols: list[str]) -> DataFrame:
    """Fold map columns per id in order: each entry of a later non-NULL map sets
    its key (even to a NULL value) and other keys stay. Done on entries, not
    whole maps, so no id's rows are ever collected together."""
    parts = [
        new.select(
            "_id",
            F.lit(m).alias("__field"),
            F.col(order).cast("long").alias("__ord"),
            F.explode_outer(F.col(f"`{m}`")).alias("__k", "__v"),
        ).where(F.col(f"`{m}`").isNotNull())
        for m in map_cols
    ]
    entries = reduce(DataFrame.unionByName, parts)
    per_key = entries.groupBy("_id", "__field", "__k").agg(F.max_by("__v", "__ord").alias("__v"))
    # One grouping per id builds every map column; an id whose column was never
    # present (all NULL maps) keeps NULL, a present but empty map stays empty.
    maps = []
    for m in map_cols:
        mine = F.col("__field") == F.lit(m)
        entry = F.when(mine & F.col("__k").isNotNull(), F.struct(F.col("__k"), F.col("__v")))
        maps.append(F.when(F.max(mine.cast("int")) == 1, F.map_from_entries(F.collect_list(entry))).alias(m))
    return per_key.groupBy("_id").agg(*maps)


def _last_present(c: Column, dtype: T.DataType) -> Column:
    """The value of the latest row where it is not NULL. A struct merges field
    by field (recursively): each field takes its latest non-NULL value, and the
    struct stays NULL only if no row had it."""
    if isinstance(dtype, T.StructType):
        fields = [_last_present(c[f.name], f.dataType).alias(f.name) for f in dtype.fields]
        return F.when(F.max(c.isNotNull().cast("int")) == 1, F.struct(*fields))
    return F.max_by(c, F.when(c.isNotNull(), F.col("__ord")))


def _fold_rows(new: DataFrame, order: str) -> DataFrame:
    """One row per id of a batch: its rows applied in order, field by field."""
    maps = [f.name for f in new.schema.fields if isinstance(f.dataType, T.MapType)]
    fields = [f for f in new.schema.fields if f.name != "_id" and f.name not in maps]
    ordered = new.withColumn("__ord", F.col(order).cast("long"))
    folded = ordered.groupBy("_id").agg(*[_last_present(F.col(f"`{f.name}`"), f.dataType).alias(f.name) for f in fields])
    if maps:
        folded = folded.join(_fold_maps(new, order, maps), "_id", "left")
    return folded.select(*[F.col(f"`{c}`") for c in new.columns])


def _newer(new: Column, old: Column, new_type: T.DataType, old_type: T.DataType) -> Column:
    """A stored value with a newer one applied: structs merge field by field, maps
    entry by entry, and any other value gives way unless the newer one is NULL."""
    if isinstance(new_type, T.MapType):
        kept = F.map_filter(old, lambda k, _: ~F.array_contains(F.map_keys(new), k))
        return F.coalesce(F.map_concat(kept, new), new, old)
    if isinstance(new_type, T.StructType):
        news, olds = ({f.name: f.dataType for f in t.fields} for t in (new_type, old_type))
        fields = [
            (_newer(new[n], old[n], news[n], olds[n]) if n in news and n in olds else (new if n in news else old)[n]).alias(n)
            for n in dict.fromkeys([*news, *olds])
        ]
        return F.when(new.isNotNull() | old.isNotNull(), F.struct(*fields))
    return F.coalesce(new, old)


def merge_upsert(old: DataFrame | None, new: DataFrame, order: str = "seq") -> DataFrame:
    """Start from the stored document (all NULL when there is none) and apply the
    id's batch rows in order: a non-NULL field replaces the current value, a NULL
    field leaves it; structs merge field by field and maps entry by entry.
    Fields only the stored side has come from it alone. The batch is folded to one
    row per id first, so the stored table is shuffled once, by one join."""
    folded = _fold_rows(new, order)
    if old is None:
        return folded
    news, olds = ({f.name: f.dataType for f in side.schema.fields} for side in (new, old))
    merged = []
    for name in dict.fromkeys([c for c in [*new.columns, *old.columns] if c != "_id"]):
        n, o = F.col(f"n.`{name}`"), F.col(f"o.`{name}`")
        if name in news and name in olds:
            merged.append(_newer(n, o, news[name], olds[name]).alias(name))
        else:
            merged.append((n if name in news else o).alias(name))
    return folded.alias("n").join(old.alias("o"), "_id", "full_outer").select("_id", *merged)


def new_ids(df: DataFrame, load_id: str | None = None) -> DataFrame:
    """Give every row a fresh ``_id``: the load's own id plus the row's position.
    The position comes from the input split, so a retried task gives the same
    ids, and ids stay unique across loads."""
    tag = load_id or uuid.uuid4().hex
    ids = F.concat(F.lit(tag + "-"), F.monotonically_increasing_id().cast("string"))
    return df.select(ids.alias("_id"), *[F.col(f"`{c}`") for c in df.columns if c != "_id"])


def merge_append(old: DataFrame | None, new: DataFrame, load_id: str | None = None) -> DataFrame:
    """With no key every batch row is a new document beside the stored ones."""
    return _union(new_ids(new, load_id), old)


def merge(old: DataFrame | None, new: DataFrame, strategy: str | None = REPLACE, order: str = "seq"):
    """Apply a conflict rule by name."""
    rule = resolve_strategy(strategy)
    if rule == SKIP:
        return merge_skip(old, new, order)
    if rule == UPSERT:
        return merge_upsert(old, new, order)
    return merge_replace(old, new, order)
