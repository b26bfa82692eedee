import math
import random
import re
from collections import Counter

import numpy as np

from keyloom.llm import neighbours, ranking, repeats


def runs_of(words, shortest):
    """All runs, found by comparing the words with themselves at every distance."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = None
        for i in range(len(words) - period + 1):
            if i < len(words) - period and words[i] == words[i + period]:
                start = i if start is None else start
            elif start is not None:
                if i - start >= period:
                    found.setdefault((start, i + period), period)
                start = None
    return sorted((start, end - start, period) for (start, end), period in found.items() if end - start >= shortest)


def texts_with_repeats(r):
    """Invented word sequences that repeat in different ways."""
    fibonacci = ["a"], ["a", "b"]
    while len(fibonacci[1]) < 300:
        fibonacci = fibonacci[1], fibonacci[1] + fibonacci[0]
    yield fibonacci[1]
    yield ["ab"[i.bit_count() % 2] for i in range(2048)]  # no run of over two periods
    for _ in range(60):
        base = [r.choice("abc") for _ in range(r.randint(1, 5))] * 60
        half = base[: r.randint(10, 90)]  # halves with a small period of their own
        yield half + half + r.choice([[], ["c"]]) + half[: r.randint(0, len(half))]
        pasted = []
        while len(pasted) < 250:
            at = r.randrange(len(pasted) + 1)
            pasted += pasted[at : at + r.randint(1, 70)] if r.random() < 0.4 else [r.choice("abcd")]
        yield pasted
        yield [r.choice("ab") for _ in range(r.randint(0, 80))]


def test_runs_equal_brute_force(spark):
    texts = [" \n".join(words) for words in texts_with_repeats(random.Random(5))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    found = {row.doc_id: row for row in repeats.collapsed_repeats(docs).collect()}
    for i, text in enumerate(texts):
        words, kept = text.split(), []
        expected = runs_of(words, repeats.SHORTEST) if len(words) < 1000 else None
        if expected is not None:
            assert [tuple(run) for run in found[i].runs] == expected
        dropped = {k for start, length, period in found[i].runs for k in range(start + period, start + length)}
        kept = [w for k, w in enumerate(words) if k not in dropped]
        assert found[i].collapsed == " ".join(kept)
    assert all(length < 3 * period for _, length, period in found[1].runs)


def test_long_periods_are_found(spark):
    words = [f"w{i}" for i in range(7001)]
    docs = spark.createDataFrame([(1, " ".join(["x", "y"] + words * 2 + words[:5] + ["z"]))], "doc_id long, text string")
    assert [tuple(run) for run in repeats.collapsed_repeats(docs).first().runs] == [(2, 14007, 7001)]


def test_repeats_of_odd_rows(made_documents, no_documents):
    found = repeats.repeat_report(made_documents).collect()
    assert len(found) == made_documents.count()
    of = {r.doc_id: r for r in found}
    assert (of[5].n_runs, of[5].start, of[5].length, of[5].period, of[5].exponent_milli) == (1, 0, 60_000, 1, 60_000_000)
    assert of[3].n_runs == 0 and of[3].start is None and of[3].runs_sha256 == of[4].collapsed_sha256 is not None
    assert repeats.repeat_report(no_documents).count() == 0


def best_documents(docs, items, most):
    terms = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    counts = [(i, Counter(terms(text))) for i, text in docs]
    n, all_terms = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    held = Counter(t for _, c in counts for t in c)
    found = []
    for item, text in items:
        scored = []
        for i, c in counts:
            m = 10 + 90 * c.total() * n // all_terms
            score = sum(
                math.floor(1000 * math.log((2 * n + 2) / (2 * held[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in set(terms(text)) if c[t]
            )
            scored += [(-score, i)] * (score > 0 and i is not None)
        found += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scored)[:most], 1)]
    return sorted(found)


def test_ranking_equals_brute_force(spark, monkeypatch):
    r = random.Random(6)
    words = ["Apple", "été", "x1", "ÉTÉ", "中文", "o'clock", "end.", *(f"w{i}" for i in range(40))]
    text = lambda n: " ".join(r.choice(words) for _ in range(n))
    docs = [(i, text(r.randint(0, 40))) for i in range(300)] + [(400 + i, "apple w1 w2") for i in range(30)] + [(500, None), (None, "w1 w3"), (501, "?!")]
    items = [(i, text(6)) for i in range(12)] + [(20, "Apple W1"), (21, None), (22, "nothing alike")]
    monkeypatch.setattr(ranking, "ITEMS_PER_PASS", 5)
    found = ranking.ranked_documents(
        spark.createDataFrame(docs, "doc_id long, text string").repartition(4), spark.createDataFrame(items, "item_id long, text string"), most=10
    )
    assert sorted(map(tuple, found.collect())) == best_documents(docs, items, 10)


def test_ranking_of_odd_rows(spark, made_documents, no_documents):
    items = spark.createDataFrame([(1, "the cat", 2.0), (1, "dog", 3.0)], "item_id long, text string, score double")
    assert [(r.rank, r.doc_id) for r in ranking.ranked_documents(made_documents, items).orderBy("rank").collect()] == [(1, 1), (2, 1), (3, 2)]
    assert ranking.ranked_documents(no_documents, items).count() == 0
    assert ranking.ranked_documents(made_documents, items.limit(0)).count() == 0


def test_neighbours_are_nearly_those_of_brute_force(spark, monkeypatch):
    r = np.random.default_rng(7)
    vectors = r.standard_normal((3000, 32)) * r.uniform(0.5, 2, (3000, 1)) + 0.3
    vectors[1000:1600] = vectors[1000]  # one vector holds many rows
    monkeypatch.setattr(neighbours, "QUERIES_PER_PASS", 100)
    monkeypatch.setattr(neighbours, "SAMPLED", 200)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>").repartition(4)
    found = {}
    for row in neighbours.nearest_vectors(table, "vec_id % 20 = 0").orderBy("rank").collect():
        found.setdefault(row.query_id, []).append((row.vec_id, row.score))
    products, hits = vectors[::20] @ vectors.T, 0
    assert sorted(found) == list(range(0, 3000, 20))
    for q, own in enumerate(products):
        true = [i for i in np.lexsort((np.arange(3000), -own.round(9))) if i != 20 * q][:20]
        assert [s for _, s in found[20 * q]] == sorted((s for _, s in found[20 * q]), reverse=True)
        assert np.allclose([s for _, s in found[20 * q]], [own[i] for i, _ in found[20 * q]], rtol=1e-12)
        hits += len(set(true) & {i for i, _ in found[20 * q]})
    assert hits >= 0.98 * 20 * len(products)


def test_neighbours_of_odd_rows(spark):
    nan = float("nan")
    rows = [(0, [1.0, 0.0]), (1, [2.0, 0.0]), (2, [0.0, 0.0]), (3, [nan, 1.0]), (4, [None, 1.0]), (5, None), (6, []), (7, [1.0]), (8, [2.0, 0.0]), (None, [9.0, 9.0]), (1, [2.0, 0.0])]
    table = spark.createDataFrame([(*row, 1) for row in rows], "vec_id long, embedding array<double>, rank int")
    found = neighbours.nearest_vectors(table, "true").orderBy("query_id", "rank").collect()
    assert [(r.query_id, r.rank, r.vec_id, r.score) for r in found] == [(0, 1, 1, 2.0), (0, 2, 8, 2.0), (1, 1, 8, 4.0), (1, 2, 0, 2.0), (8, 1, 1, 4.0), (8, 2, 0, 2.0)]
    assert neighbours.nearest_vectors(table.limit(0), "true").count() == 0
