"""Classifiers are fitted in a task."""

from keyloom.llm.quality import without_junk
from keyloom.llm.toxicity import without_toxic


def test_samples_stay_out_of_the_driver(spark, monkeypatch):
    # Texts and marks invented for the test.
    docs = spark.createDataFrame([(i, f"{'vile' if i % 2 else 'kind'} words number {i}") for i in range(60)], "doc_id long, text string")
    labels = docs.selectExpr("doc_id", "int(doc_id % 2) AS toxic", "1 AS quality")

    def refuse(self):
        raise AssertionError("the sample was sent to the driver")

    monkeypatch.setattr(type(docs), "toArrow", refuse)
    assert {r["doc_id"] % 2 for r in without_toxic(docs, labels).collect()} == {0}
    assert without_junk(docs, labels).count() == 60
