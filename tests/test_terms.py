"""Term tables count within documents."""

from keyloom.operators.terms import term_table

from helpers import rows


def test_terms_are_counted_before_they_become_rows(spark):
    # Texts invented for the test; id 1 is repeated, as is an id that is missing.
    docs = spark.createDataFrame([("1", "b a b"), ("1", "a"), ("2", ""), ("3", None), (None, "a"), (None, "a")], "_id string, text string")
    terms = term_table(docs, {"text": []})
    assert rows(terms.where("analyzer = 'standard'").drop("field", "analyzer")) == rows(
        spark.createDataFrame([("1", "a", 2), ("1", "b", 2), (None, "a", 2)], "_id string, term string, tf long")
    )
    assert rows(terms.where("analyzer = 'keyword'").drop("field", "analyzer")) == rows(
        spark.createDataFrame([("1", "b a b", 1), ("1", "a", 1), ("2", "", 1), (None, "a", 2)], "_id string, term string, tf long")
    )
    plan = terms._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate" not in plan[: plan.index("Generate")]  # what a task holds doesn't grow with its terms
