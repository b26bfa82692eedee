"""Per-column normalisation of rows into documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyloom.functions.temporal import format_millis, is_temporal, parse_multi_format

DATE_SUFFIX = "__date"


def decimal_to_double(c: Column) -> Column:
    """The double nearest to a decimal; NULL stays NULL."""
    return c.cast("double")


# Column metadata key holding a field's store type in the document table.
MAPPING_KEY = "mapping"


def normalize_column(name: str, dtype: T.DataType, null_date_as_epoch: bool = True) -> Column:
    """Document form of one top-level column: dates and timestamps become
    millisecond text mapped as ``date``, decimals doubles mapped as
    ``double``, everything else passes unchanged."""
    c = F.col(f"`{name}`")
    if is_temporal(dtype):
        return format_millis(c, null_as_epoch=null_date_as_epoch).alias(name, metadata={MAPPING_KEY: "date"})
    if isinstance(dtype, T.DecimalType):
        return decimal_to_double(c).alias(name, metadata={MAPPING_KEY: "double"})
    return c


def doc_normalize(df: DataFrame, null_date_as_epoch: bool = True) -> DataFrame:
    """Normalise every top-level column by its type, keeping column order, in one
    projection."""
    return df.select(
        *[normalize_column(f.name, f.dataType, null_date_as_epoch) for f in df.schema.fields]
    )


def date_suffix_typing(df: DataFrame, iso: bool = True) -> DataFrame:
    """Replace every string column named ``*__date`` by its timestamp reading."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if f.name.endswith(DATE_SUFFIX) and isinstance(f.dataType, T.StringType):
            cols.append(parse_multi_format(c, iso=iso).alias(f.name))
        else:
            cols.append(c)
    return df.select(*cols)


def type_dates(df: DataFrame, fields) -> DataFrame:
    """Read the named string fields (one name or several) as timestamps."""
    names = [fields] if isinstance(fields, str) else list(fields)
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise ValueError(f"date fields missing: {missing}")
    return df.withColumns({n: parse_multi_format(F.col(f"`{n}`")) for n in names})
