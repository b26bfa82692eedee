"""Jobs over the sf0.01 tables against their expected-result SQL run in DuckDB."""

import glob
import os

import pytest

from keyloom.plans import documents, query_log, search, tables
from keyloom.plans.sql import expected_sql

from helpers import duck_rows, rows


@pytest.fixture(scope="module")
def duck(sf001):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in glob.glob(os.path.join(sf001, "*.parquet")):
        con.execute(f"CREATE VIEW {os.path.basename(f)[:-8]} AS SELECT * FROM read_parquet('{f}')")
    return con


def test_late_rows_match_expected_sql(spark, sf001):
    import duckdb

    from keyloom.operators.sessions import late_rows

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    path = os.path.join(sf001, "query_log.parquet")
    con.execute(
        f"CREATE VIEW query_log_rows AS SELECT *, file_row_number AS pos "
        f"FROM read_parquet('{path}', file_row_number = true)"
    )
    got = query_log.late_report(spark, sf001)
    assert rows(got) == duck_rows(con, expected_sql("late_rows"))
    # small chunks give the same flags as one chunk per file
    scan = spark.read.parquet(path).select("request_id", "sttime", "_metadata")
    one = late_rows(scan, query_log.request_time(), 3600).select("request_id", "__pos", "late")
    small = late_rows(scan, query_log.request_time(), 3600, chunk_rows=1000).select("request_id", "__pos", "late")
    assert rows(one) == rows(small)
