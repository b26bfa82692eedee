"""Chinese words: learn them from short texts, and split text by them.

Han text has no spaces. A string of characters is taken for a word when it is frequent,
its parts meet far more often than by chance, and many different characters stand next
to it. Text is split one run of Han characters at a time; equal runs are split once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyloom.functions.text import standard_terms

HAN_RUN = r"\p{IsHan}+"
LONGEST_WORD = 4


def _han_runs(c: Column) -> Column:
    return F.regexp_extract_all(c, F.lit(HAN_RUN), 0)


def _strings(runs: DataFrame, shortest: int, *columns: str) -> DataFrame:
    """Every string of ``shortest`` to ``LONGEST_WORD`` characters in ``run``: ``at``, counted
    from 1, and its length ``n``."""
    at = runs.select(*columns, "run", F.explode(F.sequence(F.lit(1), F.char_length("run"))).alias("at"))
    return at.select("*", F.explode(F.array(*map(F.lit, range(shortest, LONGEST_WORD + 1)))).alias("n")).where(
        F.col("at") + F.col("n") - 1 <= F.char_length("run")
    )


def learn_words(texts: DataFrame, n_all: int, least_texts: int = 5, least_cohesion: float = 3.0, least_neighbours: int = 3) -> DataFrame:
    """``(word, n_texts, cohesion, n_neighbours)`` of the words in ``texts``: ``n_all``
    distinct strings ``text``.

    ``cohesion`` compares how many texts hold the word with how many would if its parts were
    independent, for the least favourable split. ``n_neighbours`` counts the different
    characters next to it on its poorer side; all that is not Han, and the text's end, count as one."""
    word = F.substring("run", F.col("at"), F.col("n"))
    before = F.when(F.col("at") > 1, F.substring("run", F.col("at") - 1, F.lit(1))).otherwise("")
    after = F.substring("run", F.col("at") + F.col("n"), F.lit(1))
    seen = _strings(texts.select("text", F.explode(_han_runs(F.col("text"))).alias("run")), 1, "text")
    seen = seen.select("text", word.alias("word"), "n", before.alias("before"), after.alias("after"))
    counts = seen.select("text", "word").distinct().groupBy("word").agg(F.count("*").alias("n_texts")).where(F.col("n_texts") >= least_texts)
    sides = (
        seen.where("n > 1").groupBy("word").agg(F.countDistinct("before").alias("b"), F.countDistinct("after").alias("a"))
        .select("word", F.least("a", "b").alias("n_neighbours")).where(F.col("n_neighbours") >= least_neighbours)
    )
    # A part is in at least as many texts as the whole, so the counts of all parts are there.
    split = counts.join(sides, "word").select("*", F.explode(F.sequence(F.lit(1), F.char_length("word") - 1)).alias("cut"))
    parts = split.select("*", F.substring("word", F.lit(1), F.col("cut")).alias("left"), F.substring("word", F.col("cut") + 1, F.lit(LONGEST_WORD)).alias("right"))
    together = parts.join(counts.toDF("left", "n_left"), "left").join(counts.toDF("right", "n_right"), "right")
    cohesion = (F.col("n_texts") * F.lit(n_all)).cast("double") / (F.col("n_left") * F.col("n_right")).cast("double")
    return (
        together.groupBy("word", "n_texts", "n_neighbours").agg(F.min(cohesion).alias("cohesion"))
        .where(F.col("cohesion") >= least_cohesion).select("word", "n_texts", "cohesion", "n_neighbours")
    )


def _every_word() -> Column:
    """All dictionary words of the run, and the characters that lie in none."""
    words = F.transform("spans", lambda s: F.substring("run", s["at"], s["n"]))
    alone = F.filter(
        F.sequence(F.lit(1), F.char_length("run")), lambda p: ~F.exists("spans", lambda s: (s["at"] <= p) & (p < s["at"] + s["n"]))
    )
    return F.concat(words, F.transform(alone, lambda p: F.substring("run", p, F.lit(1))))


def _longest_words() -> Column:
    """The run read from its start, each time by the longest dictionary word there."""

    def step(state: Column, p: Column) -> Column:
        n = F.coalesce(F.array_max(F.transform(F.filter("spans", lambda s: s["at"] == p), lambda s: s["n"])), F.lit(1))
        term = F.array(F.substring("run", p, n))
        return F.when(p == state["next"], F.struct((p + n).alias("next"), F.concat(state["terms"], term).alias("terms"))).otherwise(state)

    start = F.struct(F.lit(1).alias("next"), F.array().cast("array<string>").alias("terms"))
    return F.aggregate(F.sequence(F.lit(1), F.char_length("run")), start, step, lambda state: state["terms"])


WORD_ANALYZERS = {"max_word": _every_word, "smart": _longest_words}


def word_terms(docs: DataFrame, dictionary: DataFrame, field: str, id_col: str = "_id") -> DataFrame:
    """``(id, analyzer, term, tf)`` of a string field under both word analyzers.
    ``dictionary`` has distinct ``word`` values of 2 to ``LONGEST_WORD`` Han characters;
    without any, both analyzers equal the standard one."""
    text = docs.select(F.col(id_col), F.lower(field).alias("text"))
    runs = text.select(id_col, F.explode(_han_runs(F.col("text"))).alias("run")).groupBy(id_col, "run").agg(F.count("*").alias("times"))
    different = runs.select("run").distinct()
    spans = (
        _strings(different, 2).withColumn("word", F.substring("run", F.col("at"), F.col("n")))
        .join(dictionary.select("word"), "word").groupBy("run").agg(F.collect_list(F.struct("at", "n")).alias("spans"))
    )
    none = F.array().cast("array<struct<at:int,n:int>>")
    split = different.join(spans, "run", "left").select("run", F.coalesce("spans", none).alias("spans"))
    each = [F.struct(F.lit(name).alias("analyzer"), terms().alias("terms")) for name, terms in WORD_ANALYZERS.items()]
    han = runs.join(split.select("run", F.inline(F.array(*each))), "run").select(id_col, "analyzer", F.explode("terms").alias("term"), "times")
    others = F.filter(standard_terms(F.col("text")), lambda t: ~t.rlike(HAN_RUN))
    rest = text.select(id_col, F.explode(others).alias("term")).select(
        id_col, F.explode(F.array(*map(F.lit, WORD_ANALYZERS))).alias("analyzer"), "term", F.lit(1).cast("long").alias("times")
    )
    return han.unionByName(rest).groupBy(id_col, "analyzer", "term").agg(F.sum("times").alias("tf"))
