import hashlib
import os
import random
import re
import zlib

import numpy as np
from pyspark.sql import functions as F

from keyloom.llm import bpe, labels as labels_module, licenses, minhash, packing, quality, spotsigs, toxicity
from keyloom.llm.words import WINDOW, word_hashes


def test_word_hashes_follow_words_not_places():
    texts = [b"Ab  cd\tef", b"", b"ab CD x", b"y" * (WINDOW + 5) + b" ab"]
    words, at = word_hashes(texts)
    assert at.tolist() == [0, 3, 3, 6, 8]
    assert words[0] == words[3] == words[7] and words[1] == words[4] and len(set(words.tolist())) == 5


def shingles(text, k):
    words = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + k]) for i in range(max(1, len(words) - k + 1))} if words else set()


def components(sets, percent):
    label = {i: i for i in sets}
    linked = [
        (a, b) for a in sets for b in sets
        if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    ]
    for _ in sets:
        for a, b in linked:
            label[a] = label[b] = min(label[a], label[b])
    return label


def test_near_duplicates_equal_brute_force(spark):
    r = random.Random(4)
    word = lambda: f"w{r.randrange(5000)}"
    texts, base = {}, [[word() for _ in range(120)] for _ in range(6)]
    for i in range(90):  # copies with a few changed words, some just below and some above the threshold
        own = list(base[r.randrange(6)])
        for _ in range(r.choice([0, 1, 2, 3, 4])):
            own[r.randrange(120)] = word()
        texts[i] = " ".join(own)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {row.doc_id: row for row in minhash.near_duplicates(docs, k=3, percent=85).collect()}
    sets = {i: shingles(t, 3) for i, t in texts.items()}
    assert {i: row.component_id for i, row in found.items()} == components(sets, 85)
    assert all(row.n_shingles == len(sets[i]) and row.kept == (row.component_id == i) for i, row in found.items())


def test_near_duplicates_of_odd_rows(made_documents, no_documents):
    found = minhash.near_duplicates(made_documents).collect()
    assert len(found) == made_documents.count()
    assert {(r.doc_id, r.component_id) for r in found} == {(1, 1), (2, 1), *((i, i) for i in range(3, 9)), (None, None)}
    assert minhash.near_duplicates(no_documents).count() == 0
    kept = minhash.first_of_each_group(made_documents)
    assert kept.columns == made_documents.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 0, 1, 3, 4, 5, 6, 7, 8]


def test_packing_places_every_id_once(made_documents, no_documents):
    rows = packing.pack_documents(made_documents, with_ids=True).toPandas()
    assert rows.length.sum() == rows[rows.start == 0].doc_tokens.sum()
    assert [zlib.crc32(x) for x in rows.ids] == rows.ids_crc32.tolist() and (rows.ids.map(len) == 4 * rows.length).all()
    rows = rows.sort_values(["sequence_id", "offset"])
    filled = rows.groupby("sequence_id").length
    assert (filled.cumsum() - rows.length == rows.offset).all() and filled.sum().max() <= packing.CAPACITY
    assert rows.sequence_id.nunique() == rows.sequence_id.max() + 1
    assert packing.pack_documents(no_documents).count() == 0


def test_packed_ids_are_the_tokenizers(made_documents):
    from tokenizers import Tokenizer

    model = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    model.encode_special_tokens = True
    rows = packing.pack_documents(made_documents.where("doc_id != 5"), with_ids=True).orderBy("doc_id", "start").collect()
    for doc_id, text in made_documents.where("doc_id != 5").select("doc_id", "text").distinct().collect():
        ids = b"".join({r.start: r.ids for r in rows if r.doc_id == doc_id}.values())
        assert np.frombuffer(ids, "<u4").tolist() == model.encode(text or "", add_special_tokens=False).ids + [packing.END_ID]


def test_patterns_hold_the_demand_with_little_waste(spark):
    r = np.random.default_rng(1)
    sizes, counts = np.unique(4 * r.integers(1, 129, 20_000), return_counts=True)
    demand = spark.createDataFrame(list(zip(sizes.tolist(), counts.tolist())), "size int, count long")
    placed, held = {int(s): [] for s in sizes}, {}
    for slot in packing._slots(demand, 512).collect():
        placed[slot.slot_size] += range(slot.low, slot.high)
        for sequence in range(slot.base, slot.base + (slot.high - slot.low) // slot.each):
            held[sequence] = held.get(sequence, 0) + slot.each * slot.slot_size
    assert all(sorted(placed[s]) == list(range(n)) for s, n in zip(sizes.tolist(), counts.tolist()))
    assert max(held.values()) <= 512 and len(held) <= 1.02 * (sizes * counts).sum() / 512 + 2
    assert packing._slots(demand.limit(0), 512).count() == 0


def test_byte_pairs_equal_tiktoken():
    import tiktoken

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as f:
        lines = f.read()
    encoder = bpe.BytePairEncoder(lines)
    known = tiktoken.Encoding("test", pat_str=bpe.PATTERN, mergeable_ranks=bpe.read_ranks(lines), special_tokens={})
    r = random.Random(1)
    parts = [*"ab  \n\t'sd1.!?", "é", "中", "\x1c", "\x85", "　", " ", "Haus", "the", " don't"]
    texts = ["".join(r.choice(parts) for _ in range(r.randrange(50))) for _ in range(3000)] + ["", "a" * 3000, "!" * 999, " " * 400 + "x"]
    for text, ids in zip(texts, encoder.encode(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == known.encode_ordinary(text), text
        assert encoder.decode(ids) == text.encode()


def test_encoding_odd_rows(made_documents, no_documents):
    found = bpe.encoded(made_documents).collect()
    assert sorted(r.decoded_sha256 for r in found) == sorted(
        hashlib.sha256((r.text or "").encode()).hexdigest() for r in made_documents.collect()
    )
    assert bpe.encoded(no_documents).count() == 0


def test_fingerprints(spark, made_documents, no_documents, data_root):
    rows = spotsigs.with_next_text(made_documents).withColumn("print", spotsigs.fingerprint(F.col("found"))).collect()
    texts = sorted(((r.doc_id is not None, r.doc_id or 0, r.text or "") for r in made_documents.collect()))
    follows = [t[2] for t in texts[1:] + texts[:1]]
    assert sorted((r.text, r.next_text) for r in rows) == sorted(zip((t[2] for t in texts), follows))
    prints = {r.text: r.print for r in rows}
    assert prints[""] == "" and len({prints[t] for t in prints if t.strip()}) == len([t for t in prints if t.strip()]) - 1  # case doesn't count
    assert spotsigs.with_next_text(no_documents).count() == 0


def test_fingerprints_withstand_an_added_word(spark):
    # Invented languages: one has a common word, "ja", the other has none.
    r = random.Random(8)
    plain = [f"q{r.randrange(10**6)}" for _ in range(300)]
    running = ["ja" if i % 4 == 0 else f"v{r.randrange(10**6)}" for i in range(6000)]
    docs = spark.createDataFrame([("x", " ".join(running)), ("y", " ".join(plain))], "lang string, text string")
    common = spotsigs.common_words(docs)
    assert common == ["ja"]
    for words in (plain, running[:300]):
        pair = spark.createDataFrame([(" ".join(words), " ".join([*words[:5], "added", *words[5:]]))], "a string, b string")
        found = pair.select(*(spotsigs.signatures(F.col(c), common).alias(c) for c in "ab"))
        assert found.select(spotsigs.likeness(F.col("a"), F.col("b"))).first()[0] > 0.95
    menu = spark.createDataFrame([("ja one two three home products contact imprint",), ("ja one two three",)], "text string")
    assert menu.select(spotsigs.signatures(F.col("text"), common)).distinct().count() == 1


def test_pruned_pairs_equal_all_pairs(spark):
    r = random.Random(3)
    base = [f"w{r.randrange(900)}" if i % 3 else "the" for i in range(150)]
    texts = []
    for i in range(60):
        own = list(base)
        for _ in range(r.randrange(12)):
            own[r.randrange(150)] = f"w{r.randrange(900)}"
        texts.append((i, " ".join(own[: r.choice([150, 140, 90])])))
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    sets = {r.doc_id: set(r.found) for r in docs.select("doc_id", spotsigs.signatures(F.col("text")).alias("found")).collect()}
    first = {}
    for i in sorted(sets):
        first.setdefault(frozenset(sets[i]), i)
    ids = sorted(first.values())
    expected = {(a, b) for a in ids for b in ids if a < b and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])}
    assert expected and {(r.a, r.b) for r in spotsigs.near_copies(docs).collect()} == expected


def test_licence_passages(spark, made_documents, no_documents):
    # Invented documents around well-known notices.
    permission = next(text for name, text in licenses.TEMPLATES if name == "MIT" and len(text) > 200)
    docs = spark.createDataFrame(
        [
            (1, "Some prose.\nReleased under the MIT License!\nMore prose about a licence."),
            (2, "Intro\n\n" + permission[:150] + "\n" + permission[150:] + "\n\nEnd"),
            (3, "This work is licensed under the GNU General Public License, version 2."),
            (4, "The driving license was released under the bridge."),
        ],
        "doc_id long, text string",
    )
    found = {(r.doc_id, r.first_line, r.last_line, r.licence) for r in licenses.licence_passages(docs).collect()}
    assert found == {(1, 1, 1, "MIT"), (2, 2, 3, "MIT"), (3, 0, 0, "GPL-2.0")}
    assert licenses.licence_passages(made_documents).count() == licenses.licence_passages(no_documents).count() == 0


def test_licence_notices_inside_longer_lines(spark):
    # Invented prose around well-known notices.
    notice = next(text for name, text in licenses.TEMPLATES if name == "Apache-2.0" and "obtain a copy" in text)
    docs = spark.createDataFrame(
        [
            (1, "Intro\n\nThis project is released under the MIT License, see the file LICENSE for details."),
            (2, "We wrote this tool in a rainy spring, with friends. " + notice + " It has since found many users, in towns near and far.\nThe end"),
            (3, "The work was released under the bridge, and the driving license, version two, was not. " * 5),
        ],
        "doc_id long, text string",
    )
    found = [(r.doc_id, r.first_line, r.last_line, r.licence, r.dice, r.passage) for r in licenses.licence_passages(docs).orderBy("doc_id").collect()]
    assert found == [(1, 2, 2, "MIT", 1.0, "released under the MIT License"), (2, 0, 0, "Apache-2.0", 1.0, notice)]


def test_related_licences_are_told_apart():
    matcher = licenses.LicenceMatcher(licenses.TEMPLATES, licenses.THRESHOLD)
    for name, text in licenses.TEMPLATES:
        for around in ("{}", "It was written over many long winters, by the fire, while snow fell on " * 9 + "{} And so it ends."):
            assert [found[2] for found in matcher.scan(around.format(text).encode())] == [name], text
    free = "This {} is free software{} you can redistribute it and/or modify it under the terms of the GNU {} General Public License as published by the Free Software Foundation{} either version {} of the License, or (at your option) any later version."
    for name, words in (("LGPL-2.1", ("library", ";", "Lesser", ";", "2.1")), ("AGPL-3.0", ("program", ":", "Affero", ",", "3")), ("GPL-2.0", ("program", ";", "", ";", "2"))):
        assert [found[2] for found in matcher.scan(free.format(*words).encode())] == [name]
    opening, clauses, names, disclaimer = licenses._BSD
    two, three = "\n\n".join([opening, clauses, disclaimer]), "\n\n".join([opening, clauses, "3. " + names, disclaimer])
    assert {found[2] for found in matcher.scan(two.encode())} == {"BSD", "BSD-2-Clause"}
    assert {found[2] for found in matcher.scan(three.encode())} == {"BSD", "BSD-3-Clause"}


def test_relatives_of_common_licences_keep_their_names():
    # Well-known notices: shortened or reworded forms of more common ones.
    notices = {
        "MIT-0": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so.",
        "ECL-2.0": "Licensed under the Educational Community License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. You may obtain a copy of the License at https://opensource.org/licenses/ECL-2.0",
        "CC-BY-3.0": "Licensed under CC BY 3.0.",
        "CC-BY-NC-ND-3.0": "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivs 3.0 Unported License.",
        "CC-BY-SA-2.5": "This work is licensed under a Creative Commons Attribution-ShareAlike 2.5 License.",
        "EPL-2.0": "This program and the accompanying materials are made available under the terms of the Eclipse Public License v2.0 which is available at https://www.eclipse.org/legal/epl-v20.html",
    }
    matcher = licenses.LicenceMatcher(licenses.TEMPLATES, licenses.THRESHOLD)
    for name, text in notices.items():
        for around in ("{}", "Notes.\n{}\nMore notes.", "We wrote it by the fire, over many winters. {} And so it ends."):
            assert {found[2] for found in matcher.scan(around.format(text).encode())} == {name}, text


def test_repeated_words_count_to_the_end_of_a_text():
    start = " ".join(f"w{i}" for i in range(64))
    varied, repeated = (f"{start} {' '.join(tail)}".encode() for tail in ([f"v{i}" for i in range(63)], ["same", "word", "again"] * 21))
    mean, least = quality.shape_features([varied, repeated])[:, -5:-3].T
    assert mean[0] == least[0] == 1 and mean[1] < 0.7 and least[1] < 0.1


def test_classifiers_on_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    for job, label, least in ((toxicity.document_toxicity, "toxic", 0.93), (quality.document_quality, "quality", 0.98)):
        held = job(spark, folder).where("held_out").join(labels, "doc_id").select("predicted", label).collect()
        assert np.mean([a == b for a, b in held]) >= least


def test_classifiers_on_odd_rows(spark, made_documents, no_documents):
    labels = spark.createDataFrame([(1, 1, 0), (1, 1, 0), (2, None, None), (7, 0, 1), (None, 1, 1)], "doc_id long, quality int, toxic int")
    for keep in (toxicity.without_toxic, quality.without_junk):
        assert keep(made_documents, labels).columns == made_documents.columns
        assert keep(no_documents, labels).count() == 0
        assert keep(made_documents, labels.limit(0)).count() == made_documents.where("doc_id IS NOT NULL").count() + 2


def test_classifiers_judge_each_row_by_its_own_text(spark):
    # Invented texts: the odd ones are both marked toxic and marked junk.
    clean = [f"A quiet walk along river number {i}, with a friend and a small dog." for i in range(60)]
    bad = [f"VILE!!! VILE!!! {i} $$$ VILE!!! $$$ VILE!!! {i}" for i in range(60)]
    texts = [t for pair in zip(clean, bad) for t in pair]
    labels = spark.createDataFrame([(i, 1 - i % 2, i % 2) for i in range(120)], "doc_id long, quality int, toxic int")
    rows = [*enumerate(texts), (None, clean[0]), (None, bad[0]), (500, clean[1]), (500, bad[1])]
    docs = spark.createDataFrame([(i, t, {"k": "v"}) for i, t in rows], "doc_id long, text string, more map<string,string>")
    for keep in (toxicity.without_toxic, quality.without_junk):
        found = [(r.doc_id, r.text) for r in keep(docs, labels).collect()]
        assert sorted(found, key=str) == sorted(((i, t) for i, t in rows if "VILE" not in t), key=str)


def test_quality_needs_no_bad_marks(spark):
    # Invented texts. Only some of the good ones are marked, and nothing is marked bad.
    good = [f"A quiet walk along river number {i}, with a friend and a small dog. We met {i % 7} boats." for i in range(300)]
    bad = [f"BUY!!! {i} $$$ buy NOW!!! $$$ BUY!!! {i} >>> ###" for i in range(100)]
    docs = spark.createDataFrame(list(enumerate(good + bad)), "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1) for i in range(0, 300, 2)], "doc_id long, quality int")
    found = {r.doc_id: r.score for r in quality.scored(docs, quality.model_from(docs, labels)).collect()}
    assert min(found[i] for i in range(300)) > 0.7 and max(found[i] for i in range(300, 400)) < 0.3


def test_class_prior_of_overlapping_scores():
    draw = np.random.default_rng(3)
    for share in (0.2, 0.5, 0.9):
        mixed = np.where(draw.random(20_000) < share, draw.normal(2, 1, 20_000), draw.normal(-2, 1, 20_000))
        assert abs(quality.class_prior(draw.normal(2, 1, 20_000), mixed) - share) < 0.04


def test_samples_are_bounded_where_ids_repeat(spark):
    docs = spark.createDataFrame([(1, f"text {i}") for i in range(500)] + [(2, "one"), (3, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (2, 0), (2, 1), (3, 0), (4, 1)], "doc_id long, toxic int")
    found = labels_module.labelled_sample(docs, labels, "toxic", 10).collect()
    assert sorted((r.doc_id, r.text, r.label) for r in found) == [(2, "one", 1), (3, None, 0)]


def test_unlike_texts_with_one_id_all_stay(spark):
    one, other = (" ".join(f"{w}{i}" for i in range(30)) for w in "ab")
    rows = [(1, one, 0), (1, other, 1), (1, one, 2), (2, other + " end", 3), (3, "alone here", 4), (None, one, 5), (4, None, 6), (4, None, 7)]
    left = minhash.first_of_each_group(spark.createDataFrame(rows, "doc_id long, text string, count long")).collect()
    assert len([r for r in left if r.text == one and r.doc_id == 1]) == 1
    assert len([r for r in left if r.text and r.text.startswith(other)]) == 1
    assert sorted(str(r.doc_id) for r in left if r.text in (None, "alone here") or r.doc_id is None) == ["3", "4", "None"]
