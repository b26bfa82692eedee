"""Text analyzers: each turns a string column into an array of terms.

All run inside the JVM as regular-expression built-ins, so term extraction
stays in whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyloom.session import ship_package

# Word terms of the standard analyzer: one Han character alone, or a run of
# letters and digits that are not Han.
WORD_PATTERN = r"\p{IsHan}|[\p{L}\p{N}&&[^\p{IsHan}]]+"


def keyword_terms(c: Column) -> Column:
    """The whole non-NULL value is one exact term (the empty string included)."""
    return F.when(c.isNotNull(), F.array(c))


def standard_terms(c: Column) -> Column:
    """Lower-cased word terms; each Han character is a term of its own."""
    return F.regexp_extract_all(F.lower(c), F.lit(WORD_PATTERN), 0)


def ngram_terms(c: Column, min_n: int = 1, max_n: int = 2) -> Column:
    """Every substring of ``min_n`` to ``max_n`` consecutive code points, case and
    spaces kept. A look-ahead captures the gram at every position, so short
    strings give only the grams that fit and an emoji is one code point."""
    grams = [
        F.regexp_extract_all(c, F.lit(f"(?s)(?=(.{{{n}}}))."), 1)
        for n in range(min_n, max_n + 1)
    ]
    return grams[0] if len(grams) == 1 else F.concat(*grams)


ANALYZERS: dict[str, Callable[[Column], Column]] = {
    "keyword": keyword_terms,
    "standard": standard_terms,
    "ngram": ngram_terms,
}


@F.pandas_udf(T.StringType())
def _nfc_arrow(s: pd.Series) -> pd.Series:
    """Unicode NFC on Arrow batches, for a JVM without ICU4J."""
    import unicodedata

    return s.map(lambda v: unicodedata.normalize("NFC", v) if isinstance(v, str) else None)


_JVM_NFC: dict[str, bool] = {}


def _jvm_nfc_available(spark: SparkSession) -> bool:
    """Whether ICU4J (shipped with Spark for collations) is on the classpath."""
    app = spark.sparkContext.applicationId
    if app not in _JVM_NFC:
        try:
            spark.sql(f"SELECT reflect('{_ICU_NORMALIZER}', 'compose', 'a', false)").collect()
            _JVM_NFC[app] = True
        except Exception:
            _JVM_NFC[app] = False
    return _JVM_NFC[app]


_ICU_NORMALIZER = "com.ibm.icu.text.Normalizer"


def nfc(c: Column) -> Column:
    """Unicode NFC form. Spark has no built-in for it; ICU4J's composition
    (which Spark ships for collations) is called inside the JVM, so the
    expression needs no Python worker. Without ICU4J an Arrow UDF is used."""
    spark = SparkSession.getActiveSession()
    if spark is not None and _jvm_nfc_available(spark):
        composed = F.reflect(F.lit(_ICU_NORMALIZER), F.lit("compose"), c, F.lit(False))
        return F.when(c.isNotNull(), composed)
    ship_package(spark)
    return _nfc_arrow(c)


def strip_space(c: Column) -> Column:
    """Remove leading and trailing Unicode white space (``trim`` removes only ' ')."""
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def normal_form(c: Column) -> Column:
    """Case- and spacing-insensitive form: NFC, lower-cased, trimmed, inner runs
    of white space collapsed to one space."""
    return strip_space(F.regexp_replace(F.lower(nfc(c)), r"(?U)\s+", " "))


def name_normal_form(c: Column) -> Column:
    """Person-name form: NFC, trimmed, lower-cased."""
    return F.lower(strip_space(nfc(c)))


def country_code(c: Column) -> Column:
    """Country trimmed and upper-cased; NULL or blank becomes ``UNKNOWN``."""
    t = F.upper(strip_space(c))
    return F.when(t.isNull() | (t == ""), F.lit("UNKNOWN")).otherwise(t)
