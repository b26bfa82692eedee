"""Document ids derived from key columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def key_text(c: Column) -> Column:
    """Text of a key part as it enters an id. In a UTC session a timestamp reads
    ``yyyy-MM-dd HH:mm:ss`` plus ``.`` and the fraction without trailing zeros."""
    return c.cast("string")


def doc_id_single(c: Column) -> Column:
    """One column is the id; the column itself stays in the document."""
    return key_text(c)


def doc_id_composite(parts: Sequence[Column]) -> Column:
    """Lower-case hex MD5 of the key texts joined with no separator.

    ``(1, 23)`` and ``(12, 3)`` collide under this form; it is the default so
    ids match documents already stored. NULL in any part gives a NULL id.
    """
    return F.md5(F.concat(*[key_text(p) for p in parts]))


def doc_id_composite_safe(parts: Sequence[Column]) -> Column:
    """Collision-free id: MD5 of the compact JSON array of the key texts
    (a NULL part is written as ``null``), so it is never NULL."""
    return F.md5(F.to_json(F.array(*[key_text(p) for p in parts])))


def check_key_columns(df: DataFrame, key: Sequence[str]) -> None:
    """Key columns must exist (names match case-sensitively, untrimmed) and be
    listed once."""
    seen = set()
    dupes = [k for k in key if k in seen or seen.add(k)]
    if dupes:
        raise ValueError(f"key columns listed twice: {dupes}")
    missing = [k for k in key if k not in df.columns]
    if missing:
        raise ValueError(f"key columns missing from the data: {missing}")


def with_doc_id(df: DataFrame, key: Sequence[str], safe: bool = False) -> DataFrame:
    """Add ``_id`` in front: the column itself for one key, a composite MD5 for more."""
    check_key_columns(df, key)
    if len(key) == 1:
        id_col = doc_id_single(F.col(key[0]))
    elif safe:
        id_col = doc_id_composite_safe([F.col(k) for k in key])
    else:
        id_col = doc_id_composite([F.col(k) for k in key])
    rest = [c for c in df.columns if c != "_id"]
    return df.select(id_col.alias("_id"), *rest)
