"""Versions of events, people behind user ids, erasure and catching up, on small made-up rows."""

import datetime as dt
import random

import pytest

from clickflow.model import RAW_FIELDS
from clickflow.operators.history import version_history
from clickflow.operators.identities import linked_user_ids
from clickflow.plans import catch_up as catching
from clickflow.plans.erasure import LINES, RAW, erase_users
from clickflow.plans.warehouse import DAILY_USERS, FACTS, SESSIONS, Warehouse
from tests.test_warehouse import facts

RAW_SCHEMA = ", ".join(f"{c} {'double' if c == 'price' else 'string'}" for c in RAW_FIELDS)


def at(hour):
    return dt.datetime(2026, 6, 1, hour, tzinfo=dt.timezone.utc)


def copies(spark, rows):
    """Usable rows of (event_id, price, hour of landing), alike in all else."""
    schema = RAW_SCHEMA.replace("event_timestamp string", "event_timestamp timestamp") + ", landed_at timestamp"
    return spark.createDataFrame([(e, "u", None, "view", "p", None, price, at(0), at(hour)) for e, price, hour in rows], schema)


def versions(spark, rows):
    found = version_history(copies(spark, rows)).selectExpr("event_id", "price", "hour(known_from)", "hour(known_until)").collect()
    return sorted(map(tuple, found), key=str)


def test_resends_add_no_version_and_returns_do(spark):
    rows = [("a", 1.0, 1), ("a", 1.0, 2), ("a", 2.0, 3), ("a", 2.0, 3), ("a", 1.0, 5), ("b", None, 4), ("b", None, 6), ("c", float("nan"), 1), ("c", float("nan"), 2)]
    got = versions(spark, rows)
    assert got[:4] == [("a", 1.0, 1, 3), ("a", 1.0, 5, None), ("a", 2.0, 3, 5), ("b", None, 4, None)]
    assert len(got) == 5 and got[4][2:] == (1, None)
    assert versions(spark, rows + rows)[:4] == got[:4]


def test_versions_give_back_what_stood_at_any_time(spark):
    rnd = random.Random(3)
    # One copy per event and hour, so that the standing one is never open.
    rows = [(e, rnd.choice([1.0, 2.0, None]), hour) for e in ("a", "b", "c", None) for hour in rnd.sample(range(24), 12)]
    got = versions(spark, rows)
    for time in range(24):
        landed = sorted((r for r in rows if r[2] <= time), key=lambda r: r[2])
        standing = [(e, price) for e, price, start, end in got if start <= time and (end is None or end > time)]
        assert sorted(standing, key=str) == sorted({e: (e, price) for e, price, _ in landed}.values(), key=str)


def test_people_by_following_every_shared_session(spark):
    rnd = random.Random(5)
    users = [f"u{i:02}" for i in range(40)] + ["U01", "u01 ", "U000000"]
    rows = [(rnd.choice([None, *map(str, range(45))]), rnd.choice(users)) for _ in range(80)]
    group = {user: {user} for _, user in rows if user != "U000000"}
    for session, user in rows:
        for other, second in rows:
            if session is not None and session == other and "U000000" not in (user, second):
                merged = group[user] | group[second]
                group.update(dict.fromkeys(merged, merged))
    got = linked_user_ids(spark.createDataFrame(rows + rows, "session_id string, user_id string")).collect()
    assert sorted(map(tuple, got)) == sorted((user, min(ids), len(ids)) for user, ids in group.items())
    assert max(row.linked_ids for row in got) > 2


def test_erasure_takes_given_users_only(spark, scratch):
    warehouse = Warehouse(spark, scratch)
    raw = [(None, user) for user in ("u1", "u1", "U1", None, "u3", "u3")]
    # Broken lines belong to every user that they mention.
    lines = ['{"user_id": "u1"}', '{"user_id": "u3", "session_id": "u1"}', '{"user_id": "u1", "x', "u2 u1", "", None, "{}", "{}"]
    change = warehouse.begin()
    change.replace(RAW, spark.createDataFrame(raw, "event_id string, user_id string"))
    change.replace(LINES, spark.createDataFrame([(line,) for line in lines], "line string"))
    change.upsert(FACTS, facts(spark, ("a", "u1", "s", "view", 1.0, 1), ("b", "u3", "s", "view", 1.0, 1), ("c", "u3", "t", "view", 1.0, 2)))
    change.commit()
    untouched = [f for f in warehouse.read(FACTS).inputFiles() if "day=2/" in f]

    def erased():
        return {(r.user_id, r.table_name): r.rows_erased for r in erase_users(warehouse, ["u1", "u2", "u1"]).collect()}

    assert erased() == {("u1", RAW): 2, ("u1", LINES): 3, ("u1", FACTS): 1, ("u2", RAW): 0, ("u2", LINES): 1, ("u2", FACTS): 0}
    assert sorted(str(r.user_id) for r in warehouse.read(RAW).collect()) == ["None", "U1", "u3", "u3"]
    assert sorted(str(r.line) for r in warehouse.read(LINES).collect()) == ["", "None", lines[1], "{}", "{}"]
    assert sorted(r.event_id for r in warehouse.read(FACTS).collect()) == ["b", "c"]
    assert untouched == [f for f in warehouse.read(FACTS).inputFiles() if "day=2/" in f]
    assert sorted(r.dau for r in warehouse.read(DAILY_USERS).collect()) == [1, 1]
    assert set(erased().values()) == {0}


@pytest.fixture()
def stopped(spark, scratch):
    """A warehouse that has loaded one of four files, their notices and their rows."""
    warehouse = Warehouse(spark, scratch)
    change = warehouse.begin()
    change.replace(FACTS, facts(spark, ("a", "u0", "s", "view", 1.0, 1)), ("year", "month", "day"))
    log = "run_id long, source_file string, started_at timestamp, finished_at timestamp, status string"
    change.replace(catching.RUN_LOG, spark.createDataFrame([(7, "raw/0.json", at(0), at(0), "succeeded")], log))
    change.commit()
    notices = [(str(i), at(4 - i), "ObjectCreated:Put", "bucket", f"raw/{i}.json") for i in (0, 1, 2, 3, 3)]
    notices = spark.createDataFrame(notices, "notice_id string, event_time timestamp, event_name string, bucket string, object_key string")

    def row(file, event, user, kind="view"):
        return (event, user, "s", kind, "p", "c", 2.0, "2026-06-01T10:00:00", f"raw/{file}.json", at(9))

    # File 1 lands after file 2, so its copy of "a" wins. File 3 has no rows in the first run.
    rows = [row(0, "x", "u0"), row(1, "a", "u1"), row(1, "b", "u1"), row(2, "a", "u2"), row(2, "c", "u2")]
    bad = [row(2, f"bad{i}", "u2", "unknown") for i in range(3)]
    schema = RAW_SCHEMA + ", source_file string, landed_at timestamp"
    return warehouse, notices, lambda broken: spark.createDataFrame(rows + bad * broken, schema)


def test_catching_up_loads_files_in_landing_order(stopped):
    warehouse, notices, raw = stopped
    got = catching.catch_up(warehouse, notices, raw(False)).collect()
    assert sorted(map(tuple, got)) == [("raw/1.json", 2, 2, "succeeded"), ("raw/2.json", 2, 2, "succeeded"), ("raw/3.json", 0, 0, "succeeded")]
    assert sorted((r.event_id, r.user_id) for r in warehouse.read(FACTS).collect()) == [("a", "u1"), ("b", "u1"), ("c", "u2")]
    assert warehouse.names() == sorted([FACTS, SESSIONS, DAILY_USERS, catching.RUN_LOG, catching.FILE_QUALITY])
    ids = [r.run_id for r in warehouse.read(catching.RUN_LOG).collect()]
    assert len(set(ids)) == 4 and min(ids) == 7
    assert catching.catch_up(warehouse, notices, raw(False)).count() == 0


def test_a_failed_file_stays_pending(stopped):
    warehouse, notices, raw = stopped
    got = {r.source_file: r.status for r in catching.catch_up(warehouse, notices, raw(True)).collect()}
    assert got == {"raw/1.json": "succeeded", "raw/2.json": "failed", "raw/3.json": "succeeded"}
    assert sorted(r.event_id for r in warehouse.read(FACTS).collect()) == ["a", "b"]
    again = catching.catch_up(warehouse, notices, raw(True)).collect()
    assert [tuple(r) for r in again] == [("raw/2.json", 5, 2, "failed")]
