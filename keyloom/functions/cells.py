"""Cell text: how a typed value is stored in a wide-column cell."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def cell_text(c: Column, dtype: T.DataType) -> Column:
    """Encode a value as cell text.

    NULL is ``''``; a timestamp is its epoch milliseconds (floored); a date is
    ``yyyy-MM-dd``; a decimal is plain text at its full scale; strings are
    unchanged; maps, arrays and structs are compact JSON (map entries in order,
    NULL inside a map or list as ``null``, a struct without its NULL fields);
    binary is base64; anything else is its text.
    """
    if isinstance(dtype, T.StringType):
        e = c
    elif isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        e = F.unix_millis(c.cast("timestamp")).cast("string")
    elif isinstance(dtype, T.DecimalType):
        # A cast would write small values as 0E-18 in a session without ANSI mode.
        e = F.translate(F.format_number(c, dtype.scale), ",", "")
    elif isinstance(dtype, T.DateType):
        e = F.date_format(c, "yyyy-MM-dd")
    elif isinstance(dtype, (T.MapType, T.ArrayType, T.StructType)):
        e = F.to_json(c)
    elif isinstance(dtype, T.BinaryType):
        e = F.base64(c)
    else:
        e = c.cast("string")
    return F.coalesce(e, F.lit(""))
