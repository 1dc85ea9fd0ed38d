import datetime as dt

from clickflow.plans import load
from clickflow.plans.backfill import backfill_days
from clickflow.plans.warehouse import FACTS, Warehouse, load_batch

SCHEMA = "event_id string, v int, year int, month int, day int"


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_upsert_replaces_and_adds(spark):
    target = spark.createDataFrame([("a", 1, 2026, 6, 1), ("b", 2, 2026, 6, 1)], SCHEMA)
    batch = spark.createDataFrame([("b", 9, 2026, 6, 1), ("c", 3, 2026, 6, 1)], SCHEMA)
    once = load.upsert(target, batch)
    twice = load.upsert(once, batch)
    assert rows(once) == rows(twice) == [("a", 1, 2026, 6, 1), ("b", 9, 2026, 6, 1), ("c", 3, 2026, 6, 1)]


def test_upsert_shuffles_keys_once(spark, scratch):
    for name in ("target", "batch"):
        spark.createDataFrame([("a", 1, 2026, 6, 1)], SCHEMA).write.parquet(f"{scratch}/{name}")
    # Joined as tables too large to be sent whole to every task.
    target, batch = (spark.read.parquet(f"{scratch}/{name}").hint("merge") for name in ("target", "batch"))
    plan = load.upsert(target, batch)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and plan.count("Exchange hashpartitioning") == 2


def test_upsert_null_keys_are_matched(spark):
    target = spark.createDataFrame([(None, 1, 2026, 6, 1), (None, 2, 2026, 6, 1), ("a", 1, 2026, 6, 1)], SCHEMA)
    batch = spark.createDataFrame([(None, 7, 2026, 6, 2)], SCHEMA)
    out = load.upsert(load.upsert(target, batch), batch)
    assert rows(out.filter("event_id is null")) == [(None, 7, 2026, 6, 2)]


def test_upsert_aligns_by_name_and_keeps_repeats(spark):
    target = spark.createDataFrame([("a", 1, 2026, 6, 1), ("a", 2, 2026, 6, 1)], SCHEMA)
    batch = spark.createDataFrame([(2026, 6, 3, 5, "z")], "year int, month int, day int, v int, event_id string")
    out = load.upsert(target, batch)
    assert rows(out) == [("a", 1, 2026, 6, 1), ("a", 2, 2026, 6, 1), ("z", 5, 2026, 6, 3)]


def test_affected_partitions(spark):
    target = spark.createDataFrame([("a", 1, 2026, 6, 1), ("b", 1, 2026, 6, 2), ("c", 1, 2026, 6, 2), ("d", 1, 2026, 6, 3)], SCHEMA)
    batch = spark.createDataFrame([("a", 2, 2026, 6, 4), ("b", 2, 2026, 6, 2), ("e", 1, 2026, 6, 3)], SCHEMA)
    got = rows(load.affected_partitions(target, batch))
    assert got == [
        (2026, 6, 1, 0, 1, 0, True),
        (2026, 6, 2, 1, 1, 1, False),
        (2026, 6, 3, 1, 0, 1, False),
        (2026, 6, 4, 1, 0, 0, False),
    ]


def test_backfill_replaces_range_only(spark, scratch):
    wh = "event_id string, user_id string, session_id string, event_type string, product_id string, category string, " \
         "price double, event_timestamp timestamp, event_date date, year int, month int, day int"
    def t(d):
        return dt.datetime(2026, 6, d, 10)

    target = spark.createDataFrame(
        [(f"w{d}", "u", "s", "view", "P1", "c", 1.0, t(d), t(d).date(), 2026, 6, d) for d in (2, 3, 4, 6)], wh
    )
    warehouse = Warehouse(spark, scratch)
    load_batch(warehouse, target)
    raw = spark.createDataFrame(
        [("n3", "u", "s", "view", "P1", "c", 2.0, "2026-06-03T11:00:00"), ("x", "u", "s", "view", "P1", "c", 2.0, "2026-06-09T11:00:00")],
        "event_id string, user_id string, session_id string, event_type string, product_id string, category string, "
        "price double, event_timestamp string",
    )
    backfill_days(warehouse, raw, dt.date(2026, 6, 3), dt.date(2026, 6, 5))
    backfill_days(warehouse, raw, dt.date(2026, 6, 3), dt.date(2026, 6, 5))
    got = sorted((r.event_id, r.day) for r in warehouse.read(FACTS).collect())
    assert got == [("n3", 3), ("w2", 2), ("w6", 6)]
