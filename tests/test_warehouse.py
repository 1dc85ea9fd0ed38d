"""Warehouse tables change together, whatever stops a load."""

import datetime as dt

import pytest
from pyspark.sql.readwriter import DataFrameWriter

from clickflow.operators import metrics, sessions
from clickflow.plans import load
from clickflow.plans.warehouse import DAILY_USERS, FACTS, SESSIONS, Warehouse, load_batch, publish_facts

SCHEMA = (
    "event_id string, user_id string, session_id string, event_type string, product_id string, category string, "
    "price double, event_timestamp timestamp, event_date date, year int, month int, day int"
)


def facts(spark, *rows):
    """Events made up for the tests: (event_id, user_id, session_id, event_type, price, day of June)."""
    full = []
    for event_id, user, session, kind, price, day in rows:
        at = dt.datetime(2026, 6, day, 10, 0, len(event_id or ""))
        full.append((event_id, user, session, kind, "P1", "toys", price, at, at.date(), 2026, 6, day))
    return spark.createDataFrame(full, SCHEMA)


def contents(warehouse):
    return {name: sorted(map(repr, warehouse.read(name).collect())) for name in warehouse.names()}


def files(warehouse, day):
    return {f for f in warehouse.read(FACTS).inputFiles() if f"day={day}/" in f}


@pytest.fixture()
def old(spark):
    return facts(spark, ("a", "u1", "s1", "view", 1.0, 1), ("b", "u2", "s1", "purchase", 2.5, 2), ("c", "u1", None, "view", 1.0, 3), (None, "u3", "s2", "view", 1.0, 4))


@pytest.fixture()
def batch(spark):
    # "a" moves from day 1 to day 5, "b" changes in place, the null key is replaced.
    return facts(spark, ("a", "u1", "s1", "purchase", 9.0, 5), ("b", "u2", "s1", "purchase", 4.0, 2), (None, "u4", "s3", "view", 1.0, 4))


def test_upsert_rewrites_only_touched_days(spark, scratch, old, batch):
    warehouse = Warehouse(spark, scratch)
    load_batch(warehouse, old)
    before = {day: files(warehouse, day) for day in range(1, 6)}
    load_batch(warehouse, batch)
    got = sorted((r.event_id or "", r.user_id, r.price, r.day) for r in warehouse.read(FACTS).collect())
    assert got == [("", "u4", 1.0, 4), ("a", "u1", 9.0, 5), ("b", "u2", 4.0, 2), ("c", "u1", 1.0, 3)]
    assert files(warehouse, 3) == before[3] and not files(warehouse, 1)
    assert all(files(warehouse, day) != before[day] for day in (2, 4, 5))
    once = contents(warehouse)
    load_batch(warehouse, batch)
    assert contents(warehouse) == once
    load_batch(warehouse, batch.limit(0))
    assert contents(warehouse) == once


def test_rewritten_days_are_stored_compactly(spark, scratch, old, batch):
    warehouse = Warehouse(spark, scratch)
    load_batch(warehouse, old)
    load_batch(warehouse, batch)
    stored = warehouse.read(FACTS).inputFiles()
    assert stored and all(f.endswith(".zstd.parquet") for f in stored)


def test_days_are_pruned(spark, scratch, old):
    warehouse = Warehouse(spark, scratch)
    load_batch(warehouse, old)
    plan = warehouse.read(FACTS).where("year = 2026 and month = 6 and day = 3")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(year" in plan


def test_published_tables_agree(spark, scratch, old, batch):
    warehouse = Warehouse(spark, scratch)
    load_batch(warehouse, old)
    publish_facts(warehouse, batch)
    merged = load.upsert(old, batch)
    expected = {FACTS: merged, SESSIONS: sessions.session_summary(merged, "session_id"), DAILY_USERS: metrics.daily_active_users(merged)}
    once = contents(warehouse)
    assert once == {name: sorted(map(repr, frame.collect())) for name, frame in expected.items()}
    # By hand: s1 holds u1's purchase on day 5 and u2's on day 2.
    rows = {(r.session_id, r.user_id): (r.event_count, r.session_revenue, r.session_duration_sec) for r in warehouse.read(SESSIONS).collect()}
    assert rows == {("s1", "u1"): (1, 9.0, 3 * 86400), ("s1", "u2"): (1, 4.0, 3 * 86400), (None, "u1"): (1, 0.0, 0), ("s3", "u4"): (1, 0.0, 0)}
    publish_facts(warehouse, batch)
    assert contents(warehouse) == once


def test_a_stop_at_any_write_changes_no_table(spark, scratch, old, batch, monkeypatch):
    warehouse = Warehouse(spark, scratch)
    publish_facts(warehouse, old)
    before, reader = contents(warehouse), warehouse.read(FACTS)
    written, allowed = [], 0

    def limited(write):
        def call(self, path, *args, **options):
            if len(written) == allowed:
                raise RuntimeError("the job was stopped")
            written.append(path)
            return write(self, path, *args, **options)

        return call

    with monkeypatch.context() as patched:
        for kind in ("parquet", "json"):
            patched.setattr(DataFrameWriter, kind, limited(getattr(DataFrameWriter, kind)))
        while True:
            written.clear()
            try:
                publish_facts(warehouse, batch)
                break
            except RuntimeError:
                assert contents(warehouse) == before
                allowed += 1
    # The staged batch, three tables and the commit.
    assert allowed == 5
    assert contents(warehouse) != before and {r.event_id for r in reader.collect()} == {"a", "b", "c", None}


def test_a_change_from_an_old_state_is_refused(spark, scratch, old, batch):
    warehouse = Warehouse(spark, scratch)
    load_batch(warehouse, old)
    late = warehouse.begin()
    late.upsert(FACTS, old)
    load_batch(warehouse, batch)
    after = contents(warehouse)
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        late.commit()
    assert contents(warehouse) == after
