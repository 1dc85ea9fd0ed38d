"""Catalog entries follow their files; rolling users follow the loads."""

import datetime as dt
import random

from clickflow.plans.active_users import USER_DAYS, load_with_user_days, rolling_active_users
from clickflow.plans.warehouse import FACTS, Warehouse
from clickflow.sinks.catalog import refresh_catalog
from clickflow.sinks.writers import write_fact_table, write_table
from tests.test_warehouse import facts

PARTS = ("year", "month", "day")


def test_entries_take_what_is_new_and_keep_what_is_gone(spark, scratch):
    spark.sql("CREATE DATABASE refreshed")
    tables = {"events": (f"{scratch}/events", PARTS), "users": (f"{scratch}/users", ())}

    def refreshed():
        return sorted(tuple(r) for r in refresh_catalog(spark, tables, "refreshed").collect())

    schema = "id string, n int, old string, year int, month int, day int"
    write_fact_table(spark.createDataFrame([("a", 1, "x", 2026, 6, 1), ("b", 2, "y", 2026, 6, 2)], schema), f"{scratch}/events")
    write_table(spark.createDataFrame([(1,)], "n int"), f"{scratch}/users")
    assert refreshed() == [("events", "table", "events", "added"), ("users", "table", "users", "added")]
    assert refreshed() == []
    schema = "new double, id string, n long, year int, month int, day int"
    write_fact_table(spark.createDataFrame([(0.5, "b", 2**40, 2026, 6, 2), (1.5, "c", 3, 2026, 6, 3)], schema), f"{scratch}/events")
    gone = [("events", "column", "old", "removed"), ("events", "partition", "year=2026/month=6/day=1", "removed")]
    added = [("events", "column", "n", "changed"), ("events", "column", "new", "added"), ("events", "partition", "year=2026/month=6/day=3", "added")]
    assert refreshed() == sorted(gone + added)
    rows = spark.table("refreshed.events").select("id", "n", "new", "old", "day").collect()
    assert sorted(tuple(r) for r in rows) == [("b", 2**40, 0.5, None, 2), ("c", 3, 1.5, None, 3)]
    assert refreshed() == gone


def test_rolling_users_by_counting_every_span(spark):
    rnd = random.Random(1)
    start = dt.date(2026, 1, 1)
    days = [(start + dt.timedelta(days=rnd.choice([0, 1, 2, 3, 9, 10, 31, 40, 41, 80])), rnd.choice(["a", "b", "B", "c", "d ", None])) for _ in range(60)]
    days.append((start + dt.timedelta(days=200), None))

    def users(last, span):
        return len({u for d, u in days if u is not None and last - dt.timedelta(days=span) < d <= last})

    got = {r.event_date: (r.dau, r.wau, r.mau) for r in rolling_active_users(spark.createDataFrame(days, "event_date date, user_id string")).collect()}
    assert got == {d: (users(d, 1), users(d, 7), users(d, 30)) for d, _ in days}


def test_a_load_renews_the_users_of_touched_days(spark, scratch):
    warehouse = Warehouse(spark, scratch)
    load_with_user_days(warehouse, facts(spark, ("a", "u1", "s", "view", 1.0, 1), ("b", "u2", "s", "view", 1.0, 2), ("c", "u3", "s", "view", 1.0, 9)))
    kept = [f for f in warehouse.read(USER_DAYS).inputFiles() if "day=9/" in f]
    # "a" moves from day 1 to day 2.
    load_with_user_days(warehouse, facts(spark, ("a", "u1", "s", "view", 1.0, 2)))
    got = [tuple(r)[1:] for r in sorted(rolling_active_users(warehouse.read(USER_DAYS)).collect())]
    assert got == [(2, 2, 2, 1.0), (1, 1, 3, 0.3333)]
    assert kept == [f for f in warehouse.read(USER_DAYS).inputFiles() if "day=9/" in f] and warehouse.names() == [FACTS, USER_DAYS]
