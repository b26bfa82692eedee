"""Cell text read back as typed values. What does not fit its type reads as NULL."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from keyloom.functions.temporal import EPOCH_MILLIS_PATTERN, MAX_MILLIS, MIN_MILLIS

NUMBER_PATTERN = r"^[+-]?\d+(\.\d+)?\z"
_STRING = r'"(?:[^"\\\x00-\x1F]++|\\(?:["\\/bfnrt]|u[0-9A-Fa-f]{4}))*+"'
_ENTRY = rf"\s*+{_STRING}\s*+:\s*+(?:{_STRING}|null)\s*+"
#: A JSON object whose values are strings or null.
TEXT_OBJECT_PATTERN = rf"^\s*+\{{(?:\s*+|{_ENTRY}(?:,{_ENTRY})*+)\}}\s*+\z"


def integer(c: Column) -> Column:
    """Digits with an optional sign, within the range of an int."""
    return F.when(c.rlike(EPOCH_MILLIS_PATTERN), c.try_cast("int"))


def number(c: Column) -> Column:
    """The double nearest to a number with or without a fraction."""
    return F.when(c.rlike(NUMBER_PATTERN), c.try_cast("double"))


def epoch_time(c: Column) -> Column:
    """The time of whole epoch milliseconds within the years 1 to 9999."""
    millis = F.when(c.rlike(EPOCH_MILLIS_PATTERN), c.try_cast("long"))
    return F.when(millis.between(MIN_MILLIS, MAX_MILLIS), F.timestamp_millis(millis))


def text_map(c: Column) -> Column:
    """A JSON object of distinct keys with text or null values."""
    entries = F.from_json(F.when(c.rlike(TEXT_OBJECT_PATTERN), c), "map<string,string>")
    keys = F.map_keys(entries)
    return F.when(F.size(keys) == F.size(F.array_distinct(keys)), entries)
