"""Components, sampling, near copies and sketches against brute force."""

import itertools
import random

from pyspark.sql import functions as F

from keyloom.operators import similarity
from keyloom.operators.graph import connected_components, star_edges, with_component_sizes
from keyloom.operators.sample import stratified_sample
from keyloom.operators.similarity import minhash_signatures, near_copy_pairs
from keyloom.operators.sketches import distinct_estimate
from keyloom.session import write_once


def _union_find(nodes, pairs):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    comp = {}
    for n in nodes:
        comp.setdefault(find(n), []).append(n)
    return {n: (min(c), len(c)) for c in comp.values() for n in c}


def test_components_match_union_find(spark):
    rnd = random.Random(7)
    nodes = [f"u{i:03d}" for i in range(300)]
    groups = [(f"g{rnd.randrange(120)}", n) for n in nodes for _ in range(rnd.randrange(0, 3))]
    # a long chain and an isolated node
    groups += [(f"chain{i}", nodes[i]) for i in range(50)] + [(f"chain{i}", nodes[i + 1]) for i in range(50)]
    members = spark.createDataFrame(groups, "grp string, node string")
    labels = with_component_sizes(
        connected_components(spark.createDataFrame([(n,) for n in nodes], "node string"), star_edges(members, ["grp"]))
    )
    got = {r["node"]: (r["component"], r["component_size"]) for r in labels.collect()}
    by_group = {}
    for g, n in groups:
        by_group.setdefault(g, []).append(n)
    pairs = [(m[0], x) for m in by_group.values() for x in m[1:]]
    assert got == _union_find(nodes, pairs)


def test_stratified_sample_sizes_and_repeatability(spark):
    rows = [(f"r{i}", "CN") for i in range(5077)] + [(f"s{i}", "US") for i in range(250)] + [("t0", "FR")]
    df = spark.createDataFrame(rows, "request_id string, country string")
    a = stratified_sample(df, "country", "request_id", 0.01, seed=3)
    b = stratified_sample(df, "country", "request_id", 0.01, seed=3)
    counts = {r["country"]: r["count"] for r in a.groupBy("country").count().collect()}
    assert 50 <= counts["CN"] <= 51 and 2 <= counts["US"] <= 3 and counts.get("FR", 0) <= 1
    assert sorted(r[0] for r in a.select("request_id").collect()) == sorted(r[0] for r in b.select("request_id").collect())
    assert a.select("request_id").distinct().count() == a.count()


def test_near_copies_found_against_exact_jaccard(spark):
    rnd = random.Random(11)
    vocab = [f"w{i}" for i in range(400)]
    base = [rnd.sample(vocab, 40) for _ in range(20)]
    texts = []
    for i, words in enumerate(base):
        texts.append((f"a{i:02d}", words))
        texts.append((f"b{i:02d}", words[:-1] + ["extra"]))  # a near copy
    df = spark.createDataFrame(texts, "id string, words array<string>")
    pairs = near_copy_pairs(df, "id", F.col("words"), threshold=0.8)
    found = {(r["id_a"], r["id_b"]) for r in pairs.collect()}
    for i in range(20):
        assert (f"a{i:02d}", f"b{i:02d}") in found
    for a, b in found:
        wa, wb = set(dict(texts)[a]), set(dict(texts)[b])
        assert len(wa & wb) / len(wa | wb) > 0.6


def test_near_copies_equal_comparing_all_signatures(spark):
    rnd = random.Random(12)
    vocab = [f"w{i}" for i in range(300)]
    texts = {}
    for base in range(12):  # drifting copies: neighbours are alike, the ends of a chain are not
        words = rnd.sample(vocab, 30)
        for step in range(12):
            texts[f"{rnd.random():.9f}"] = list(words)
            words[rnd.randrange(30)] = f"new{base}-{step}"
    texts |= {"x": ["w1", "w2"], "y": ["w2", "w1", "w1"], "z": ["w2", "w1"], "none": []}
    df = spark.createDataFrame(list(texts.items()), "id string, words array<string>")
    sigs = {r["id"]: r["sig"] for r in minhash_signatures(df, "id", F.col("words")).collect()}
    agreement = {(a, b): sum(x == y for x, y in zip(sigs[a], sigs[b])) / 64 for a in sigs for b in sigs if a < b}
    first = {i: min(j for j in sigs if sigs[j] == sigs[i]) for i in sigs}
    expected = {(a, b): e for (a, b), e in agreement.items() if e >= 0.8 and (first[b] == a or (first[a] == a and first[b] == b))}
    assert len(expected) > 100 and ("x", "z") in expected and ("y", "z") not in expected
    pairs = near_copy_pairs(df, "id", F.col("words"), threshold=0.8).collect()
    assert len(pairs) == len(expected) and {(r["id_a"], r["id_b"]): r["est_jaccard"] for r in pairs} == expected


def test_pairs_that_share_a_band_by_chance_are_not_stored(spark, monkeypatch):
    rnd = random.Random(13)
    vocab = [f"w{i}" for i in range(24)]  # so few words that different texts often share a band
    texts = [(i, rnd.sample(vocab, 8)) for i in range(600)]
    df = spark.createDataFrame(texts, "id long, words array<string>")
    stored = {}

    def count_rows(rows, name):
        out = write_once(rows, name)
        stored[name] = out.count()
        return out

    monkeypatch.setattr(similarity, "write_once", count_rows)
    pairs = near_copy_pairs(df, "id", F.col("words"), threshold=0.8).count()
    sigs = [r["sig"] for r in minhash_signatures(df, "id", F.col("words")).collect()]
    cuts = [b * 64 // 13 for b in range(14)]
    met = sum(any(a[x:y] == b[x:y] for x, y in zip(cuts, cuts[1:])) for a, b in itertools.combinations(sigs, 2))
    assert 0 < pairs and pairs <= stored["near-copy-candidates"] + 600 and stored["near-copy-candidates"] < met / 20


def test_distinct_estimate_close(spark):
    df = spark.range(0, 50000).select((F.col("id") % 20000).alias("u"), (F.col("id") % 3).alias("d"))
    small = spark.range(0, 57).select(F.col("id").alias("u"), F.lit(9).alias("d"))
    both = df.unionByName(small).groupBy("d").agg(
        distinct_estimate(F.col("u")).alias("e"), F.countDistinct("u").alias("n")
    ).collect()
    got = {r["d"]: r["e"] for r in both}
    exact = {r["d"]: r["n"] for r in both}
    for d, n in exact.items():
        assert abs(got[d] - n) <= 0.05 * n
    assert got[9] == 57


def _brute_sessions(events, gap):
    out = []
    by_user = {}
    for u, t, q in events:
        by_user.setdefault(u, []).append((t, q))
    for u, evs in by_user.items():
        evs.sort()
        cur = None
        for t, q in evs:
            if cur is None or t - cur["end"] > gap:
                if cur:
                    out.append(cur)
                cur = {"u": u, "start": t, "end": t, "n": 0, "qs": set()}
            cur["end"] = t
            cur["n"] += 1
            cur["qs"].add(q)
        out.append(cur)
    return sorted((s["u"], s["start"], s["end"], s["n"], len(s["qs"])) for s in out)


def test_sessions_match_brute_force_across_bucket_edges(spark):
    import datetime

    from keyloom.operators.sessions import sessionize

    rnd = random.Random(5)
    base = datetime.datetime(2024, 1, 1)
    events = []
    for u in ["hot", "a", "b"]:
        t = 0
        for _ in range(400 if u == "hot" else 60):
            t += rnd.choice([1, 59, 600, 1800, 1800, 1801, 3600, 5])
            events.append((u, base + datetime.timedelta(seconds=t), f"q{rnd.randrange(5)}"))
    df = spark.createDataFrame(events, "uid string, ts timestamp, query string")
    got = sessionize(df, "uid", "ts", 1800, bucket_seconds=120, distinct_col="query")
    rows = sorted((r["uid"], r["start_ts"], r["end_ts"], r["n_requests"], r["n_distinct_queries"]) for r in got.collect())
    assert rows == _brute_sessions(events, datetime.timedelta(seconds=1800))
