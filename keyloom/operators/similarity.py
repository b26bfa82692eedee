"""Near-copy detection by MinHash signatures and banded LSH.

Each distinct text is reduced to its word set. Words are exploded once and
every signature position is a ``min`` of a seeded hash, so the signature is a
plain partially-aggregated grouping in generated code. A pair at the threshold
may differ in a few positions only. Signatures are cut into one band more than
that, so every such pair agrees on a whole band and no pair is missed. Texts with
equal signatures are compared once, by their smallest id.

Many texts share a band by chance. Each text therefore brings a few bits of every
position to its bands, which rule out nearly all of these pairs where they meet, and
only the pairs that are left are stored and compared by their signatures.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyloom.session import write_once


def minhash_signatures(texts: DataFrame, id_col: str, words: Column, num_hashes: int = 64) -> DataFrame:
    """``(id, sig)``: ``sig[i]`` is the smallest hash of the text's words under
    seed ``i``, of which the lowest 31 bits are kept. Texts without words get no
    signature. Texts are dealt out by id first, as they are shorter than signatures."""
    exploded = texts.repartition(id_col).select(F.col(id_col).alias("id"), F.explode(F.array_distinct(words)).alias("w"))
    smallest = [F.min(F.xxhash64(F.lit(i), F.col("w"))) for i in range(num_hashes)]
    return exploded.groupBy("id").agg(F.array(*[h.bitwiseAND(F.lit(0x7FFFFFFF)).cast("int") for h in smallest]).alias("sig"))


def signature_agreement(a: Column, b: Column, num_hashes: int) -> Column:
    """Share of positions where two signatures agree: an estimate of the
    Jaccard overlap of the word sets."""
    same = [F.when(a[i] == b[i], 1).otherwise(0) for i in range(num_hashes)]
    total = same[0]
    for s in same[1:]:
        total = total + s
    return total / F.lit(num_hashes)


CODE_BITS = 4
CODES_PER_LONG = 64 // CODE_BITS


def _position_codes(sig: Column, num_hashes: int) -> list[Column]:
    """The lowest four bits of every signature position, sixteen positions to a long."""
    longs = []
    for start in range(0, num_hashes, CODES_PER_LONG):
        packed = F.lit(0).cast("long")
        for k in range(min(CODES_PER_LONG, num_hashes - start)):
            code = sig[start + k].bitwiseAND(F.lit(2**CODE_BITS - 1)).cast("long")
            packed = packed.bitwiseOR(F.shiftleft(code, CODE_BITS * k))
        longs.append(packed)
    return longs


def _differing_codes(a: Column, b: Column) -> Column:
    """How many of the sixteen codes in two longs differ."""
    bits = a.bitwiseXOR(b)
    bits = bits.bitwiseOR(F.shiftrightunsigned(bits, 1))
    bits = bits.bitwiseOR(F.shiftrightunsigned(bits, 2))
    return F.bit_count(bits.bitwiseAND(F.lit(0x1111111111111111)))


def _sharing_a_band(numbered: DataFrame, num_hashes: int, may_differ: int) -> DataFrame:
    """Pairs ``(n_a, n_b)`` of signatures that agree on a whole band and whose codes
    differ in at most ``may_differ`` positions, as those of every wanted pair do."""
    cuts = [b * num_hashes // (may_differ + 1) for b in range(may_differ + 2)]
    bands = [F.xxhash64(F.lit(low), F.slice("sig", low + 1, high - low)) for low, high in zip(cuts, cuts[1:])]
    codes = [code.alias(f"code{i}") for i, code in enumerate(_position_codes(F.col("sig"), num_hashes))]
    coded = numbered.select("n", F.array(*bands).alias("bands"), *codes)

    def side(name: str) -> DataFrame:
        return coded.select(F.explode("bands").alias("band"), F.col("n").alias(f"n_{name}"), *[F.col(f"code{i}").alias(f"{name}{i}") for i in range(len(codes))])

    differing = sum((_differing_codes(F.col(f"a{i}"), F.col(f"b{i}")) for i in range(len(codes))), F.lit(0))
    met = side("a").join(side("b"), "band").where((F.col("n_a") < F.col("n_b")) & (differing <= may_differ))
    return met.select("n_a", "n_b").distinct()


def near_copy_pairs(texts: DataFrame, id_col: str, words: Column, threshold: float = 0.8, num_hashes: int = 64) -> DataFrame:
    """Pairs ``(id_a, id_b, est_jaccard)`` of near-copy texts, ``id_a`` the smaller.

    Of texts with equal signatures, the smallest id stands for all: each other
    one is paired with it alone. Between these representatives, every pair whose
    signatures agree on at least ``threshold`` of their positions is returned."""
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    digest = F.unhex(F.md5(F.concat_ws(",", F.col("sig").cast("array<string>"))))
    sigs = minhash_signatures(texts, id_col, words, num_hashes).where("id IS NOT NULL")
    sigs = write_once(sigs.withColumn("digest", digest), "signatures")
    first = sigs.groupBy("sig", "digest").agg(F.min("id").alias("id")).withColumn("n", F.monotonically_increasing_id())
    first = write_once(first, "distinct-signatures")

    equal = (
        sigs.select("digest", F.col("id").alias("id_b")).join(first.select("digest", F.col("id").alias("id_a")), "digest")
        .where("id_a != id_b").select("id_a", "id_b", F.lit(1.0).alias("est_jaccard"))
    )

    may_differ = num_hashes - math.ceil(threshold * num_hashes - 1e-9)
    pairs = write_once(_sharing_a_band(first, num_hashes, may_differ), "near-copy-candidates")
    a = first.select(F.col("n").alias("n_a"), F.col("id").alias("a"), F.col("sig").alias("sig_a"))
    b = first.select(F.col("n").alias("n_b"), F.col("id").alias("b"), F.col("sig").alias("sig_b"))
    scored = pairs.join(a, "n_a").join(b, "n_b").select(
        F.least("a", "b").alias("id_a"), F.greatest("a", "b").alias("id_b"),
        signature_agreement(F.col("sig_a"), F.col("sig_b"), num_hashes).alias("est_jaccard"),
    )
    return scored.where(F.col("est_jaccard") >= F.lit(threshold)).unionByName(equal)
