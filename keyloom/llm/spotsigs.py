"""Document fingerprints from spot signatures: short chains of content words, each
with the common word before it. Common words are spread evenly over running text
and rare in menus and boilerplate, so the chains follow the prose. Which words are
common is counted in the documents themselves, per language.

Everything runs inside Spark's own expressions.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyloom.session import read_table, write_once

#: Common words of English, German, French and Spanish, for texts without a collection to count in.
COMMON_WORDS = (
    "a an and are as at be but by for from had has have he her his in is it its not of on or she that the their they this to was were "
    "which will with you das den der des die ein eine er es ist mit nicht sich sie und von zu aux ce dans elle est et il la le les "
    "ne pas pour que qui sur un une del el en las los no para por se su y"
).split()
#: A word is common if it makes up this share of its language, of which there must be some words to count.
COMMON_SHARE, COUNTED_WORDS = 0.01, 5000
CHAIN = 3
#: Every run of CHAIN words.
_RUN = f"(?<![^ ])(?=((?:[^ ]++ ){{{CHAIN}}}))"


def _words(text: Column) -> Column:
    """Lower-case words, each with a space after it."""
    return F.concat(F.ltrim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{M}\p{N}]+", " ")), F.lit(" "))


def common_words(docs: DataFrame) -> list[str]:
    """The most frequent words of every language in ``docs``. Without a column
    ``lang``, all texts count as one language."""
    lang = F.col("lang").cast("string") if "lang" in docs.columns else F.lit(None).cast("string")
    each = docs.select(lang.alias("lang"), F.explode(F.split(F.rtrim(_words(F.col("text"))), " +")).alias("word")).where("word != ''")
    counts = write_once(each.groupBy("lang", "word").agg(F.count("*").alias("n")), "word-counts")
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total")).where(F.col("total") >= COUNTED_WORDS)
    common = counts.join(F.broadcast(totals), counts["lang"].eqNullSafe(totals["lang"])).where(F.col("n") >= COMMON_SHARE * F.col("total"))
    return sorted(r["word"] for r in common.select("word").distinct().collect())  # at most 1 / COMMON_SHARE per language


def _spot(common: list[str]) -> str:
    """A common word and up to CHAIN content words after it."""
    by_letter: dict[str, list[str]] = {}
    for word in common:
        by_letter.setdefault(word[0], []).append(word[1:])
    anchor = f"(?:{'|'.join(f'{first}(?:{"|".join(rest)})' for first, rest in by_letter.items())}) "
    return f"(?<![^ ]){anchor}(?:(?!{anchor})[^ ]++ ){{1,{CHAIN}}}"


def signatures(text: Column, common: list[str] = COMMON_WORDS) -> Column:
    """The sorted distinct hashes of the text's chains, which start at the words in
    ``common``. A text without any such chain has one for every run of words. Case
    and punctuation don't count. A text without any letter or digit is one
    signature, an empty one none."""
    once = lambda value, use: F.element_at(F.transform(F.array(value), use), 1)  # evaluates value a single time
    runs = lambda words: once(F.regexp_extract_all(words, F.lit(_RUN), F.lit(1)), lambda r: F.when(F.size(r) > 0, r).otherwise(F.array(words)))
    chains = lambda words: once(F.regexp_extract_all(words, F.lit(_spot(common)), F.lit(0)), lambda s: F.when(F.size(s) > 0, s).otherwise(runs(words)))
    hashes = lambda words: F.sort_array(F.array_distinct(F.transform(chains(words) if common else runs(words), lambda s: F.shiftright(F.xxhash64(s), 24))))
    found = once(_words(text), lambda words: F.when(F.trim(words) == "", F.array(F.xxhash64(text))).otherwise(hashes(words)))
    return F.when(text == "", F.array().cast("array<bigint>")).otherwise(found)


def fingerprint(found: Column) -> Column:
    """Signatures as text: hexadecimal numbers in order, separated by spaces."""
    return F.array_join(F.transform(found, F.hex), " ")


def likeness(a: Column, b: Column) -> Column:
    """Jaccard similarity of two signature arrays; two empty ones are alike."""
    shared = F.size(F.array_intersect(a, b))
    every = F.size(a) + F.size(b) - shared
    return F.when(every == 0, 1.0).otherwise(shared / every)


def near_copies(docs: DataFrame, threshold: float = 0.8, common: list[str] = COMMON_WORDS) -> DataFrame:
    """``(a, b, likeness)``: pairs of distinct fingerprints at least ``threshold``
    alike, named by their smallest ``doc_id``. No pair is missed.

    Sets are partitioned by length, so that only those in the same or the next
    partition can be alike enough. Within these, two such sets share one of their
    rarest signatures, and the lengths are checked before the sets are compared.
    Rows without an id, and empty texts, are in no pair.
    """
    signed = docs.where("doc_id IS NOT NULL").select("doc_id", signatures(F.coalesce("text", F.lit("")), common).alias("found"))
    sets = write_once(
        signed.where(F.size("found") > 0).groupBy("found").agg(F.min("doc_id").alias("doc_id"))
        .withColumn("n", F.size("found")).withColumn("part", F.floor(F.log("n") / math.log(1 / threshold) + 1e-9)),
        "spot-sets",
    )
    each = sets.select("doc_id", "n", "part", F.explode("found").alias("spot"))
    counts = write_once(each.groupBy("spot").agg(F.count("*").alias("uses")), "spot-uses")
    rarest = each.join(counts, "spot").groupBy("doc_id", "n", "part").agg(F.sort_array(F.collect_list(F.struct("uses", "spot"))).alias("all"))
    needed = F.col("n") - F.ceil(F.col("n") * threshold - 1e-9) + 1
    index = write_once(rarest.select("doc_id", "n", "part", F.explode(F.slice("all.spot", F.lit(1), needed.cast("int"))).alias("spot")), "spot-index")
    left = index.select("spot", F.explode(F.array("part", F.col("part") + 1)).alias("part"), F.col("doc_id").alias("a"), F.col("n").alias("n_a"))
    right = index.toDF("b", "n_b", "part", "spot")
    pairs = left.join(right, ["spot", "part"]).where(
        (F.col("a") != F.col("b")) & (F.least("n_a", "n_b") >= F.greatest("n_a", "n_b") * threshold - 1e-9)
    ).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    found = sets.select("doc_id", "found")
    return (
        pairs.join(found.toDF("a", "found_a"), "a").join(found.toDF("b", "found_b"), "b")
        .select("a", "b", likeness(F.col("found_a"), F.col("found_b")).alias("likeness")).where(F.col("likeness") >= threshold)
    )


def with_next_text(docs: DataFrame, common: list[str] = COMMON_WORDS) -> DataFrame:
    """``(doc_id, text, found, next_text, next_found)``: each document's signatures,
    and text and signatures of the document with the next larger id; the first
    follows the last. NULL texts are empty; rows without an id come first.

    Documents are dealt into ranges of ids, a few for each shuffle partition. Each
    range also gets a copy of the first document after it, so no window spans more
    than a range and the texts are shuffled once.
    """
    spark = docs.sparkSession
    at = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63)))
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), at.alias("at")).withColumn("place", F.col("at").cast("double"))
    ranges = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = sorted(set(rows.approxQuantile("place", [i / ranges for i in range(1, ranges)], 0.2 / ranges)))
    dealt = Bucketizer(splits=[-math.inf, *cuts, math.inf], inputCol="place", outputCol="block").transform(rows) if cuts else rows.withColumn("block", F.lit(0))
    dealt = dealt.withColumn("block", F.col("block").cast("int"))  # a window on doubles would shuffle the texts again
    firsts = sorted((r["block"], r["first"]) for r in dealt.groupBy("block").agg(F.min("at").alias("first")).collect())  # one row per range
    follows = [(start, firsts[i - 1][0]) for i, (_, start) in enumerate(firsts)]
    edges = F.broadcast(spark.createDataFrame(follows, "at long, before int"))
    copies = dealt.join(edges, "at").select("doc_id", "text", "at", F.col("before").alias("block"), F.lit(True).alias("copy"))
    both = dealt.select("doc_id", "text", "at", "block", F.lit(False).alias("copy")).unionByName(copies)
    signed = both.repartition("block").withColumn("found", signatures(F.col("text"), common))
    order = Window.partitionBy("block").orderBy("copy", "at", "text")
    following = signed.withColumn("next_text", F.lead("text").over(order)).withColumn("next_found", F.lead("found").over(order))
    return following.where("NOT copy").select("doc_id", "text", "found", "next_text", "next_found")


def edited_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """How the fingerprint of every document withstands an edit: the last quarter
    of the text is replaced by the start of the next document."""
    table = read_table(spark, base_dir, "documents")
    common = common_words(table)
    docs = with_next_text(table, common).withColumn("n_chars", F.length("text").cast("long"))
    edited = F.expr("concat(left(text, n_chars - n_chars DIV 4), left(next_text, n_chars DIV 4))")
    changed = docs.withColumn("edited", edited).withColumn("edited_found", signatures(F.col("edited"), common))
    return changed.select(
        "doc_id",
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        fingerprint(F.col("found")).alias("fingerprint"),
        fingerprint(F.col("edited_found")).alias("edited_fingerprint"),
        likeness(F.col("found"), F.col("edited_found")).alias("near_edited"),
        likeness(F.col("found"), F.col("next_found")).alias("near_next"),
    )
