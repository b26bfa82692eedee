"""Plan checks: loads stay in the JVM, scans are pruned and filters pushed."""

import os
import re

import pytest

from keyloom.operators.cells import rows_to_cells
from keyloom.operators.terms import term_table
from keyloom.plans import query_log
from keyloom.plans.loads import load_documents

PYTHON_OR_RDD = ("ArrowEvalPython", "BatchEvalPython", "PythonUDF", "ExistingRDD", "RDDScan", "MapInPandas")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def inputs(spark, sf001):
    batch = spark.read.parquet(os.path.join(sf001, "person_batches.parquet"))
    stored = spark.read.parquet(os.path.join(sf001, "stored_documents.parquet"))
    return batch, stored


@pytest.mark.parametrize("strategy", ["replace", "skip", "upsert"])
def test_loads_run_without_python_or_rdds(inputs, strategy):
    batch, stored = inputs
    load = load_documents(batch, existing=stored, key=["name", "birthday"], strategy=strategy,
                          analyzers={"name": ["ngram"], "description": ["standard"]})
    for df in (load.documents, load.rejects, load.terms):
        text = plan_text(df)
        assert not any(p in text for p in PYTHON_OR_RDD), text


def test_cells_and_terms_run_without_python(inputs):
    batch, _ = inputs
    assert not any(p in plan_text(rows_to_cells(batch, "name")) for p in PYTHON_OR_RDD)
    assert not any(p in plan_text(term_table(batch, {"description": ["ngram"]}, id_col="seq")) for p in PYTHON_OR_RDD)


def test_cell_count_is_rows_times_columns(inputs):
    batch, _ = inputs
    n = batch.count()
    assert rows_to_cells(batch, "name").count() == n * (len(batch.columns) - 1)


def test_postings_keep_no_table_of_all_terms(spark, sf001):
    """A request's different terms are found within its row, not by grouping all terms of all requests."""
    text = plan_text(query_log.postings(spark, sf001))
    assert "keys=[request_id" in text and "Generate explode(array_distinct" in text
    assert not re.search(r"keys=\[request_id#\d+, term#", text), text
