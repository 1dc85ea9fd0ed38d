"""Rule checks, reconciliation, baskets and session lengths on rows worked out by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from clickflow.operators import audits, baskets, rules, sessions

NAN = float("nan")


def rows(frame):
    return sorted((tuple(r) for r in frame.collect()), key=repr)


def test_rules_and_the_rows_that_break_them(spark, scratch):
    # The rows are made up; "rules" and "row" are names that the checks use inside.
    events = spark.createDataFrame(
        [("a", "view", 1.0, 1), ("a", "View", -1.0, 2), (None, None, NAN, 3), (None, "view", None, 4), ("b", "view", 0.0, 5), ("c", "buy ", 2.0, 6)],
        "id string, kind string, price double, row int",
    ).withColumn("rules", F.lit("x"))
    known = spark.createDataFrame([("a",), ("b",), ("b",), (None,)], "name string")
    declared = [
        rules.Rule("id", "unique"), rules.Rule("id", "not_null"), rules.Rule("kind", "one_of", ["view"]),
        rules.Rule("price", "at_least", 0), rules.Rule("id", "found_in", ("known", "name")), rules.Rule("row", "not_null"),
    ]
    got = rules.check_rules(events, declared, {"known": known}, f"{scratch}/failures")
    assert [tuple(r) for r in got.collect()] == [
        ("id:unique", 6, 4, False), ("id:not_null", 6, 2, False), ("kind:one_of", 6, 2, False),
        ("price:at_least", 6, 2, False), ("id:found_in", 6, 1, False), ("row:not_null", 6, 0, True),
    ]
    written = spark.read.parquet(f"{scratch}/failures")
    assert written.columns == [*events.columns, "broken_rule"]
    assert rows(written.select("row", "broken_rule")) == sorted([
        (1, "id:unique"), (2, "id:unique"), (2, "kind:one_of"), (2, "price:at_least"), (3, "id:unique"), (3, "id:not_null"),
        (3, "price:at_least"), (4, "id:unique"), (4, "id:not_null"), (6, "kind:one_of"), (6, "id:found_in"),
    ], key=repr)
    nothing = rules.check_rules(events.limit(0), declared, {"known": known}, f"{scratch}/none")
    assert {tuple(r)[1:] for r in nothing.collect()} == {(0, 0, True)}
    with pytest.raises(ValueError, match="unknown check"):
        rules.check_rules(events, [rules.Rule("id", "short")], {}, f"{scratch}/x")


def test_how_warehouse_and_lake_disagree(spark):
    schema = "event_id string, user_id string, price double, kind string"
    lake = [("same", "u", NAN, None), ("lost", "u", 1.0, "v"), ("edit", "u", 1.0, "v"), ("twice", "u", 1.0, "v"), (None, "u", 1.0, "v")]
    stored = [("same", "u", NAN, None), ("edit", "U", None, "v"), ("twice", "u", 1.0, "v"), ("twice", "u", 1.0, "v"), ("old", "u", 1.0, "v"), (None, "u", 1.0, "v "), ("gone", "u", 1.0, "v"), ("gone", "u", 2.0, "v")]
    frames = [spark.createDataFrame(r, schema) for r in (lake, stored)]
    got = audits.reconcile(*frames, compared=("user_id", "price", "kind"))
    assert {r.event_id: (r.status, r.warehouse_rows, r.changed_columns) for r in got.collect()} == {
        "lost": ("missing", 0, []), "edit": ("changed", 1, ["price", "user_id"]), "twice": ("repeated", 2, []),
        "old": ("extra", 1, []), None: ("changed", 1, ["kind"]), "gone": ("repeated", 2, []),
    }
    assert audits.reconcile(frames[0], frames[0], compared=("user_id", "price", "kind")).count() == 0


def _purchases(spark, pairs):
    return spark.createDataFrame([(s, p, "purchase") for s, p in pairs], "session_id string, product_id string, event_type string")


def test_products_bought_together(spark):
    bought = _purchases(spark, [("s1", "B"), ("s1", "A"), ("s1", "A"), ("s2", "A"), ("s2", "B"), ("s2", "C"), ("s3", "A"), (None, "A"), (None, "B"), ("s3", None)])
    seen = bought.where("session_id = 's3'").select("session_id", F.lit("C").alias("product_id"), F.lit("view").alias("event_type"))
    got = rows(baskets.products_bought_together(bought.union(seen)))
    assert got == [("A", "B", 2, 3, 2), ("A", "C", 1, 3, 1), ("B", "C", 1, 2, 1)]


def test_a_very_large_basket_is_spread_over_tasks(spark):
    bought = _purchases(spark, [("big", f"p{i:03}") for i in range(120)] + [("s", "p000"), ("s", "p001")])
    got = baskets.products_bought_together(bought, block=10)
    assert got.count() == 120 * 119 // 2 == got.where("product_a < product_b").distinct().count()
    assert rows(got.where("sessions > 1")) == [("p000", "p001", 2, 2, 2)]
    assert rows(got) == rows(baskets.products_bought_together(bought))


def test_session_lengths(spark):
    day = dt.datetime(2026, 6, 1, 23, 59)
    summary = spark.createDataFrame(
        [(day, 0, 1), (day, 59, 4), (day, 59, 2), (day, 60, 2), (day, 99999, 500), (day + dt.timedelta(minutes=1), 3600, 20)],
        "session_start timestamp, session_duration_sec long, event_count long",
    )
    first, second = day.date(), day.date() + dt.timedelta(days=1)
    assert set(rows(sessions.session_length_distribution(summary))) == {
        (first, 0, 1, 1), (first, 0, 2, 2), (first, 60, 2, 1), (first, 3600, 20, 1), (second, 3600, 20, 1),
    }
    with pytest.raises(ValueError, match="first buckets"):
        sessions.session_length_distribution(summary, duration_starts=(60,))
