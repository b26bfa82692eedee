"""Phrase search: texts whose terms hold a query's terms directly one after another."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyloom.functions.text import standard_terms

# Longer phrases are looked up by their first terms. Queries seldom have more terms.
HEAD_TERMS = 16


def _runs_of_terms(length):
    """The runs of ``length`` terms in the array ``terms``, as text. Terms hold no spaces."""
    return F.transform(
        F.sequence(F.lit(1), F.greatest(F.size("terms") - length + 1, F.lit(1))),
        lambda at: F.array_join(F.slice("terms", at, length), " "),
    )


def _long_phrases_held(texts: DataFrame, phrases: DataFrame) -> DataFrame:
    """``(_id, n_terms, phrase)`` for every place where a text holds a phrase of more than
    ``HEAD_TERMS`` terms. The first terms lead to the places, where the whole phrase is
    then compared, so a text's work doesn't grow with the number of phrase lengths."""
    terms = F.split("phrase", " ")
    heads = phrases.where(F.size(terms) > HEAD_TERMS).select("phrase", F.array_join(F.slice(terms, 1, HEAD_TERMS), " ").alias("head"))
    keyed = texts.where(F.size("terms") > HEAD_TERMS).withColumn("text_key", F.md5(F.to_json(F.struct("_id", "terms"))))
    places = keyed.select("text_key", F.posexplode(_runs_of_terms(HEAD_TERMS)).alias("at", "head"))
    begun = places.join(heads.hint("merge"), "head").select("text_key", "at", "phrase").distinct()
    whole = F.array_join(F.slice("terms", F.col("at") + 1, F.size(terms)), " ")
    return keyed.join(begun, "text_key").where(whole == F.col("phrase")).select("_id", F.size("terms").alias("n_terms"), "phrase")


def phrase_matches(queries: DataFrame, docs: DataFrame, top: int = 10) -> DataFrame:
    """``(phrase, n_documents, top_ids)`` per distinct phrase of ``queries`` (column
    ``phrase``: terms joined by spaces) that some row of ``docs`` (``_id``, ``text``) holds.

    The phrases' lengths, up to ``HEAD_TERMS``, say which runs of terms to take from the
    texts. A run then meets its phrase by an equi-join, so only real matches leave it.
    Most occurrences come first, then texts of fewer terms, then smaller ids."""
    phrases = queries.where("phrase != ''").select("phrase").distinct()
    lengths = phrases.select(F.least(F.size(F.split("phrase", " ")), F.lit(HEAD_TERMS + 1)).alias("n")).distinct()
    wanted = sorted(r["n"] for r in lengths.collect())
    if not wanted:
        return phrases.select("phrase", F.lit(0).cast("long").alias("n_documents"), F.array().cast("array<string>").alias("top_ids"))
    texts = docs.select("_id", standard_terms(F.col("text")).alias("terms")).where(F.size("terms") > 0)
    held = F.explode(F.flatten(F.array(*[F.when(F.size("terms") >= n, _runs_of_terms(n)).otherwise(F.array().cast("array<string>")) for n in wanted if n <= HEAD_TERMS] or [F.array().cast("array<string>")])))
    # The runs take far more room than the texts, by whose size Spark would choose to broadcast them.
    places = texts.select("_id", F.size("terms").alias("n_terms"), held.alias("phrase")).join(phrases.hint("merge"), "phrase")
    if wanted[-1] > HEAD_TERMS:
        places = places.unionByName(_long_phrases_held(texts, phrases))
    found = places.groupBy("phrase", "_id", "n_terms").agg(F.count("*").alias("times"))
    held_by = Window.partitionBy("phrase")
    ranked = found.withColumn("n_documents", F.count("*").over(held_by)).withColumn(
        "rank", F.row_number().over(held_by.orderBy(F.desc("times"), "n_terms", "_id"))
    )
    return ranked.where(F.col("rank") <= top).groupBy("phrase", "n_documents").agg(
        F.array_sort(F.collect_list(F.struct("rank", "_id")))["_id"].alias("top_ids")
    )
