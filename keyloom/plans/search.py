"""Jobs that join the query log with the document index: what searches find, and
which words people search for."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.functions.text import standard_terms
from keyloom.operators.lexicon import learn_words, word_terms
from keyloom.operators.phrases import phrase_matches
from keyloom.plans.documents import person_documents, stored_documents
from keyloom.plans.query_log import normalized_counts
from keyloom.session import write_once


def answered_queries(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every logged query, how many stored descriptions hold it as a phrase, and the
    ten best. Queries that differ only in what stands between their terms are searched once."""
    counts = normalized_counts(spark, base_dir).select("query_norm", "n_requests")
    asked = write_once(counts.withColumn("phrase", F.array_join(standard_terms(F.col("query_norm")), " ")), "asked")
    found = phrase_matches(asked, stored_documents(spark, base_dir).select("_id", F.col("description").alias("text")))
    return asked.join(found, "phrase", "left").select(
        "query_norm", "n_requests", F.coalesce("n_documents", F.lit(0)).alias("n_documents"),
        F.coalesce("top_ids", F.array().cast("array<string>")).alias("top_ids"),
    )


def searched_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """The Chinese words of the logged queries, written as a dictionary. Each different
    query counts once, however often it was asked."""
    texts = write_once(normalized_counts(spark, base_dir).select(F.col("query_norm").alias("text")), "query-texts")
    return write_once(learn_words(texts, texts.count()), "dictionary")


def description_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """Person descriptions split by the words people search for."""
    return word_terms(person_documents(spark, base_dir, "description"), searched_words(spark, base_dir), "description")
