import datetime as dt
import json
import os
import time

import pytest
from pyspark.sql import functions as F

from clickflow.model import RAW_EVENT_SCHEMA
from clickflow.operators import sessions
from clickflow.plans.ingest import landed_lines
from clickflow.plans.warehouse import Warehouse, load_batch
from clickflow.streaming import metrics
from clickflow.streaming.daily import apply_daily_batch, read_daily_users, run_stream_daily_users
from clickflow.streaming.dedup import run_stream_dedup
from clickflow.streaming.sessions import apply_session_batch, merge_intervals, read_sessions, run_stream_sessions
from pyspark.sql import types as T

SCHEMA = T.StructType(
    [*RAW_EVENT_SCHEMA.fields, T.StructField("source_file", T.StringType()), T.StructField("landed_at", T.TimestampType())]
)
D = dt.datetime(2026, 6, 1, 10)


def land(spark, root, name, rows, when):
    path = os.path.join(root, name)
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(path)
    for d, _, files in os.walk(path):
        for f in files:
            os.utime(os.path.join(d, f), (when, when))


def row(eid, user, minutes, landed, etype="view", price=1.0):
    """A made-up raw event row for the test."""
    t = (D + dt.timedelta(minutes=minutes)).strftime("%Y-%m-%dT%H:%M:%S")
    return (eid, user, "s", etype, "P1", "c", price, t, "f", landed)


def test_stream_restart_and_late_events(spark, scratch):
    src, state = f"{scratch}/src", f"{scratch}/state"
    l1, l2 = D, D + dt.timedelta(days=1)
    t0 = time.time() - 1000
    land(spark, src, "a", [row("e1", "u", 0, l1), row("e2", "u", 50, l1), row("e1", "u", 0, l1)], t0)
    first = run_stream_sessions(spark, src, state, f"{scratch}/cp", SCHEMA)
    assert sorted(r.events for r in first.collect()) == [1, 1]
    # A late event at minute 25 bridges the two sessions; a resent e2 is ignored.
    land(spark, src, "b", [row("e3", "u", 25, l2), row("e2", "u", 50, l2), row("e5", "u", 200, l2)], t0 + 10)
    out = run_stream_sessions(spark, src, state, f"{scratch}/cp", SCHEMA)
    got = sorted((r.user_id, r.session_start, r.session_end, r.events) for r in out.collect())
    assert got == [("u", D, D + dt.timedelta(minutes=50), 3),
                   ("u", D + dt.timedelta(minutes=200), D + dt.timedelta(minutes=200), 1)]
    again = run_stream_sessions(spark, src, state, f"{scratch}/cp", SCHEMA)
    assert [tuple(r) for r in again.collect()] == [tuple(r) for r in out.collect()]


def test_replayed_session_batch_completes_what_a_stop_left(spark, scratch):
    schema = "user_id string, event_timestamp timestamp"
    batch = [(f"u{i}", D + dt.timedelta(minutes=m)) for i in range(20) for m in (0, 10)]
    path = f"{scratch}/sessions"
    # The first try stopped with one of 20 users written; the next batch came after a full one.
    apply_session_batch(spark.createDataFrame(batch[:2], schema), path, 0)
    for _ in range(2):
        apply_session_batch(spark.createDataFrame(batch, schema), path, 0)
        assert sorted((r.user_id, r.events) for r in read_sessions(spark, path).collect()) == sorted((f"u{i}", 2) for i in range(20))
    late = spark.createDataFrame([("u0", D + dt.timedelta(minutes=30))], schema)
    apply_session_batch(late, path, 1)
    apply_session_batch(late, path, 1)
    got = {r.user_id: r.events for r in read_sessions(spark, path).collect()}
    assert got == {f"u{i}": 3 if i == 0 else 2 for i in range(20)}


def test_interval_merge_equals_batch_sessions(spark, data_root):
    clean = spark.read.parquet(f"{data_root}/sf0.01/warehouse_events.parquet").select(
        "user_id", F.timestamp_seconds(F.unix_seconds("event_timestamp")).alias("event_timestamp")
    )
    halves = clean.randomSplit([0.5, 0.5], seed=3)
    from clickflow.streaming.sessions import sessions_from_events

    merged = merge_intervals(sessions_from_events(halves[0]).unionByName(sessions_from_events(halves[1])))
    whole = sessions.sessionize(clean).groupBy("user_id", "reconstructed_session_id").agg(
        F.min("event_timestamp").alias("session_start"), F.max("event_timestamp").alias("session_end"),
        F.count(F.lit(1)).alias("events"))
    want = sorted(tuple(r) for r in whole.select("user_id", "session_start", "session_end", "events").collect())
    assert sorted(tuple(r) for r in merged.select("user_id", "session_start", "session_end", "events").collect()) == want


def test_stream_dedup_and_daily(spark, scratch):
    src = f"{scratch}/src"
    t0 = time.time() - 1000
    land(spark, src, "a", [row("e1", "u1", 0, D, "purchase", 5.0), row("e2", "u2", 1, D), row(None, "u3", 2, D)], t0)
    land(spark, src, "b", [row("e1", "u1", 0, D + dt.timedelta(hours=1), "purchase", 9.0), row("e4", "u1", 3, D)], t0 + 10)
    dedup = run_stream_dedup(spark, src, f"{scratch}/dd", f"{scratch}/cp1", SCHEMA)
    assert sorted((r.event_id, r.price) for r in dedup.collect()) == [("e1", 5.0), ("e2", 1.0), ("e4", 1.0)]
    daily = run_stream_daily_users(spark, src, f"{scratch}/daily", f"{scratch}/cp2", SCHEMA)
    # e1 (first arrival, 5.0), e2 and e4; the null-id row is dropped.
    assert [tuple(r) for r in daily.collect()] == [(dt.date(2026, 6, 1), 2, 3, 5.0)]


def test_replayed_daily_batch_completes_what_a_stop_left(spark, scratch):
    ev = spark.createDataFrame(
        [("u1", "purchase", 2.504, dt.date(2026, 6, 1)), ("u2", "view", 1.0, dt.date(2026, 6, 1))],
        "user_id string, event_type string, price double, event_date date",
    )
    assert read_daily_users(spark, scratch).count() == 0
    # The first try stopped with one of two users written.
    apply_daily_batch(ev.filter("user_id = 'u1'"), scratch, 0)
    for _ in range(2):
        apply_daily_batch(ev, scratch, 0)
        assert [tuple(r) for r in read_daily_users(spark, scratch).collect()] == [(dt.date(2026, 6, 1), 2, 2, 2.5)]
    apply_daily_batch(ev.filter("user_id = 'u1'"), scratch, 1)
    # Fractions of a cent add up before rounding: 2.504 twice is 5.01.
    assert [tuple(r) for r in read_daily_users(spark, scratch).collect()] == [(dt.date(2026, 6, 1), 2, 3, 5.01)]


def test_dedup_state_survives_restart(spark, scratch):
    src, sink, cp = f"{scratch}/src", f"{scratch}/dd", f"{scratch}/cp"
    t0 = time.time() - 1000
    land(spark, src, "a", [row("e1", "u1", 0, D, "purchase", 5.0), row("e2", "u2", 1, D)], t0)
    first = run_stream_dedup(spark, src, sink, cp, SCHEMA)
    assert sorted(r.event_id for r in first.collect()) == ["e1", "e2"]
    # The second file resends e1 with another price; after the restart the
    # stored state still knows e1, so only e3 is added.
    land(spark, src, "b", [row("e1", "u1", 0, D + dt.timedelta(hours=2), "purchase", 9.0), row("e3", "u3", 2, D)], t0 + 10)
    second = run_stream_dedup(spark, src, sink, cp, SCHEMA)
    assert sorted((r.event_id, r.price) for r in second.collect()) == [("e1", 5.0), ("e2", 1.0), ("e3", 1.0)]
    third = run_stream_dedup(spark, src, sink, cp, SCHEMA)
    assert third.count() == 3


def many_files(spark, src):
    """Ten small landed files; each sends e0 anew at another price, the earliest landing last by name."""
    for i in range(10):
        landed = D + dt.timedelta(hours=10 - i)
        rows = [row("e0", "u0", 10 * i, landed, "purchase", float(i)), row(f"f{i}", f"u{i}", 0, landed)]
        land(spark, src, f"f{i}", rows, landed.timestamp())


def test_dedup_takes_many_small_files_at_once(spark, scratch):
    many_files(spark, f"{scratch}/src")
    out = run_stream_dedup(spark, f"{scratch}/src", f"{scratch}/dd", f"{scratch}/cp", SCHEMA)
    assert sorted((r.event_id, r.price) for r in out.collect()) == [("e0", 9.0), *[(f"f{i}", 1.0) for i in range(10)]]
    assert [n for n in os.listdir(f"{scratch}/cp/commits") if n.isdigit()] == ["0"]


def test_daily_users_take_many_small_files_at_once(spark, scratch):
    many_files(spark, f"{scratch}/src")
    out = run_stream_daily_users(spark, f"{scratch}/src", f"{scratch}/daily", f"{scratch}/cp", SCHEMA)
    assert [tuple(r) for r in out.collect()] == [(dt.date(2026, 6, 1), 10, 11, 9.0)]
    assert [n for n in os.listdir(f"{scratch}/cp/commits") if n.isdigit()] == ["0"]


def test_sessions_take_many_small_files_at_once(spark, scratch):
    many_files(spark, f"{scratch}/src")
    out = run_stream_sessions(spark, f"{scratch}/src", f"{scratch}/state", f"{scratch}/cp", SCHEMA)
    got = sorted((r.user_id, r.session_start, r.events) for r in out.collect())
    # e0 counts at its first landing only, 90 minutes after f0 of the same user.
    assert got == sorted([("u0", D + dt.timedelta(minutes=90), 1), *[(f"u{i}", D, 1) for i in range(10)]])
    assert [n for n in os.listdir(f"{scratch}/cp/commits") if n.isdigit()] == ["0"]


def test_metrics_forget_what_lost_its_last_event_after_a_stop(spark, scratch, monkeypatch):
    fact, landing, root, cp = (f"{scratch}/{x}" for x in ("fact", "landing", "metrics", "cp"))
    day = {"u1": D, "u3": D + dt.timedelta(days=1)}
    # Made-up events; the landed file moves e0 from u1 to u2 and to the next day.
    rows = [(f"e{i}", u, "s", "view", "P1", "c", 1.0, t, t.date(), t.year, t.month, t.day) for i, (u, t) in enumerate(day.items())]
    names = [f.name for f in RAW_EVENT_SCHEMA.fields]
    types = [T.TimestampType() if n == "event_timestamp" else f.dataType for n, f in zip(names, RAW_EVENT_SCHEMA.fields)]
    dated = T.StructField("event_date", T.DateType())
    schema = T.StructType([*map(T.StructField, names, types), dated, *[T.StructField(p, T.IntegerType()) for p in ("year", "month", "day")]])
    warehouse = Warehouse(spark, fact)
    load_batch(warehouse, spark.createDataFrame(rows, schema))
    os.makedirs(landing)
    moved = dict(zip(names, ["e0", "u2", "s", "view", "P1", "c", 1.0, "2026-06-02T10:00:00"]))
    with open(f"{landing}/a.json", "w") as f:
        f.write(json.dumps(moved) + "\n")

    def stop(*_):
        raise RuntimeError("stopped after the upsert")

    with monkeypatch.context() as patched:
        patched.setattr(metrics, "refresh_metrics", stop)
        with pytest.raises(Exception, match="stopped after the upsert"):
            metrics.run_incremental_metrics(warehouse, landed_lines(spark, landing), root, cp)
    metrics.run_incremental_metrics(warehouse, landed_lines(spark, landing), root, cp)
    got = metrics.read_metrics(spark, root)
    assert sorted(r.user_id for r in got["session_summary"].collect()) == ["u2", "u3"]
    assert [(r.category, r.total_events) for r in got["category_performance"].collect()] == [("c", 2)]
