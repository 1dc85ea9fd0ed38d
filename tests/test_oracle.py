"""Each job with SQL is compared with DuckDB over the same tables, as a multiset of rows."""

import os

import duckdb
import pytest

from clickflow import jobs, sql
from tests.conftest import multiset, norm

TABLES = ("raw_events", "landing_lines", "landed_objects", "warehouse_events", "ingest_log", "product_catalog",
          "declared_fields", "events")


@pytest.fixture(scope="module")
def duck(data_root):
    base = os.path.join(data_root, "sf0.01")
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    return con, base


# Columns that hold the time of the run, so no statement can predict them.
RUN_TIME_COLUMNS = ("run_timestamp",)


def _compare(con, spark, base, name):
    cur = con.execute(sql.query(name))
    names = [d[0] for d in cur.description]
    keep = [i for i, n in enumerate(names) if n not in RUN_TIME_COLUMNS]
    expected = [tuple(norm(r[i]) for i in keep) for r in cur.fetchall()]
    df = getattr(jobs, name)(spark, base)
    assert [c for c in df.columns if c not in RUN_TIME_COLUMNS] == [names[i] for i in keep]
    df = df.drop(*RUN_TIME_COLUMNS)
    got = [tuple(norm(x) for x in r) for r in df.collect()]
    assert len(got) == len(expected)
    assert multiset(got) == multiset(expected)


@pytest.mark.parametrize("name", sql.available())
def test_matches_sql(spark, duck, name):
    con, base = duck
    _compare(con, spark, base, name)


@pytest.fixture(scope="module")
def duck_odd(data_root):
    base = os.path.join(data_root, "odd")
    if not os.path.isdir(base):
        pytest.skip("no odd tables beside the scale folders")
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    return con, base


@pytest.mark.parametrize("name", sql.available())
def test_odd_tables_match_sql(spark, duck_odd, name):
    con, base = duck_odd
    _compare(con, spark, base, name)
