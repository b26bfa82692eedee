"""Phrase search, learned words and bulk-load regions on small made-up rows."""

import glob

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from keyloom.operators.lexicon import learn_words, word_terms
from keyloom.operators.phrases import phrase_matches
from keyloom.operators.terms import single_analyzer_terms
from keyloom.session import run_dir
from keyloom.sources.cellstore import region_report, write_regions


def test_phrases_overlap_and_rank(spark):
    docs = spark.createDataFrame(
        [("b", "A a, a a!"), ("a", "x a a y"), ("c", "a-a"), ("d", "a b a"), ("e", None), ("f", "..."), ("g", "a A")], "_id string, text string"
    )
    queries = spark.createDataFrame([("a a",), ("a a",), ("b a",), ("",), ("a a a a a",), ("a c",)], "phrase string")
    found = {r.phrase: (r.n_documents, r.top_ids) for r in phrase_matches(queries, docs, top=3).collect()}
    assert found == {"a a": (4, ["b", "c", "g"]), "b a": (1, ["d"])}
    assert phrase_matches(queries.where("phrase = ''"), docs).count() == 0


def test_long_phrases_of_many_lengths(spark):
    # Made-up texts: "w0 w1 ... w59" twice under one id, once after other words, and one word repeated.
    line = [f"w{i}" for i in range(60)]
    texts = [("a", " ".join(line)), ("a", " ".join(line)), ("b", "w5 w0 " + ", ".join(line)), ("c", "x " * 40), (None, " ".join(line[:30]))]
    docs = spark.createDataFrame(texts, "_id string, text string")
    phrases = [" ".join(line[3:3 + n]) for n in range(14, 50)] + [" ".join(["x"] * 20), " ".join(["x"] * 41), " ".join(line[:20] + ["no"])]
    queries = spark.createDataFrame([(p,) for p in phrases], "phrase string")
    matches = phrase_matches(queries, docs)
    found = {r.phrase: (r.n_documents, r.top_ids) for r in matches.collect()}
    assert found == {
        p: (3, ["a", None, "b"]) if n <= 27 else (2, ["a", "b"]) for n, p in zip(range(14, 50), phrases)
    } | {" ".join(["x"] * 20): (1, ["c"])}

    def work(df):
        return df._jdf.queryExecution().optimizedPlan().toString().count("sequence(1")

    # More lengths of long phrases are no more work for each text.
    assert work(matches) == work(phrase_matches(queries.where(F.col("phrase").isin(phrases[0], phrases[1], phrases[2], phrases[9])), docs))


def test_words_split_text_finely_and_coarsely(spark):
    docs = spark.createDataFrame([(1, "北京大学生Go 2大学"), (2, None), (3, "?"), (4, "北京北京")], "_id long, body string")
    words = spark.createDataFrame([("北京",), ("大学",), ("北京大学",), ("学生",)], "word string")
    found = {}
    for r in word_terms(docs, words, "body").collect():
        found.setdefault((r._id, r.analyzer), {})[r.term] = r.tf
    assert found == {
        (1, "max_word"): {"北京": 1, "大学": 2, "北京大学": 1, "学生": 1, "go": 1, "2": 1},
        (1, "smart"): {"北京大学": 1, "生": 1, "go": 1, "2": 1, "大学": 1},
        (4, "max_word"): {"北京": 2},
        (4, "smart"): {"北京": 2},
    }
    standard = sorted(map(tuple, single_analyzer_terms(docs, "body", "standard").collect()))
    for name in ("max_word", "smart"):
        plain = word_terms(docs, words.limit(0), "body").where(f"analyzer = '{name}'").drop("analyzer")
        assert sorted(map(tuple, plain.collect())) == standard


def test_words_need_company_and_cohesion(spark):
    texts = [f"{a}音乐{b}" for a, b in ("天地", "人山", "日月", "风云", "x?")] + ["水火"] + [f"text {i}" for i in range(20)]
    found = learn_words(spark.createDataFrame([(t,) for t in texts], "text string"), len(texts)).collect()
    assert [(r.word, r.n_texts, r.cohesion, r.n_neighbours) for r in found] == [("音乐", 5, 5 * 26 / 25, 5)]


def test_regions_hold_whole_sorted_rows(spark):
    # One row holds most bytes: its region is larger, and regions it covers stay empty.
    cells = [(f"k{i:03}", "uc", q, "v" * (2000 if i == 50 else 3)) for i in range(100) for q in "ba"] + [("é", "x", "a", "")]
    path = run_dir(spark, "regions-test")
    report = region_report(write_regions(spark.createDataFrame(cells, "row_key string, family string, qualifier string, value string"), path, 4)).orderBy("region_no").collect()
    sizes = {}
    for cell in cells:
        sizes[cell[0]] = sizes.get(cell[0], 0) + sum(len(part.encode()) for part in cell)
    want, before, total = {}, 0, sum(sizes.values())
    for key in sorted(sizes, key=str.encode):
        want.setdefault(1 + 4 * before // total, []).append(key)
        before += sizes[key]
    assert [(r.region_no, r.start_key, r.end_key, r.n_rows, r.n_bytes) for r in report] == [
        (no, keys[0], keys[-1], len(keys), sum(sizes[k] for k in keys)) for no, keys in want.items()
    ]
    assert len(report) < 4 and sum(r.n_cells for r in report) == len(cells)
    for file in glob.glob(f"{path.removeprefix('file:')}/region_no=*/*.parquet"):
        held = [tuple(r.values()) for r in pq.ParquetFile(file).read(["row_key", "family", "qualifier"]).to_pylist()]
        assert held == sorted(held)
