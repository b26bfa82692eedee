"""Streams read a table that lies in several part files, as a writer leaves it."""

import os

import pytest

from keyloom.plans import cells, documents, query_log, streams

from helpers import rows


@pytest.fixture(scope="module")
def parted(spark, sf0001, tmp_path_factory):
    """The streamed tables, each as a folder of three files."""
    base = str(tmp_path_factory.mktemp("parted"))
    for name in ("kv_puts", "person_batches", "query_log", "stored_documents"):
        spark.read.parquet(os.path.join(sf0001, f"{name}.parquet")).repartition(3).write.parquet(f"{base}/{name}.parquet")
    return base


def test_cells_from_part_files(spark, sf0001, parted):
    assert rows(streams.stream_kv(spark, parted)) == rows(cells.kv_current(spark, sf0001))


def test_documents_from_part_files(spark, sf0001, parted):
    assert rows(streams.stream_upsert(spark, parted)) == rows(documents.load_upsert(spark, sf0001))


def test_requests_from_part_files(spark, sf0001, parted):
    expected = query_log.requests(spark, sf0001, "uid", "sttime")
    assert rows(streams.stream_dedup(spark, parted)) == rows(expected)


def test_hours_from_part_files(spark, sf0001, parted):
    assert rows(streams.stream_hourly(spark, parted)) == rows(streams.stream_hourly(spark, sf0001))
