import datetime as dt

from clickflow.functions.keys import decode_object_key
from clickflow.model import RAW_EVENT_SCHEMA
from clickflow.plans import ingest
from clickflow.sources.landing import parse_json_lines, read_json_events


def parse(spark, lines):
    df = spark.createDataFrame([(i, l) for i, l in enumerate(lines)], "line_no int, line string")
    return {r.line_no: r for r in parse_json_lines(df, RAW_EVENT_SCHEMA).collect()}


def test_permissive_parse(spark):
    # Made-up JSON lines for the test, one fault each.
    got = parse(spark, [
        '{"event_id": "a", "price": 12.5, "app_version": "3.1"}',
        '{"event_id": "b", "price": "12.50"}',
        '{"event_id": "c", "user_id": 123, "price": true}',
        '{"Event_ID": "d"}',
        '{"event_id": "e", "category": " Shoes "}',
        '{"event_id": "f", "pri',
        "",
        "   ",
        '{"event_id": "\\u00e9g", "category": "ｖ"}',
        '[{"event_id": "h"}]',
        '{"event_id": null, "price": 3}',
    ])
    assert set(got) == {0, 1, 2, 3, 4, 5, 8, 9, 10}
    assert (got[0].event_id, got[0].price) == ("a", 12.5)
    assert (got[1].event_id, got[1].price) == ("b", None)
    assert (got[2].user_id, got[2].price) == ("123", None)
    assert got[3].event_id is None
    assert got[4].category == " Shoes "
    assert all(getattr(got[5], f) is None for f in RAW_EVENT_SCHEMA.fieldNames())
    assert all(getattr(got[9], f) is None for f in RAW_EVENT_SCHEMA.fieldNames())
    assert (got[8].event_id, got[8].category) == ("ég", "ｖ")
    assert (got[10].event_id, got[10].price) == (None, 3.0)


def test_read_json_files_only_json(spark, scratch):
    with open(f"{scratch}/a.json", "w") as f:
        f.write('{"event_id": "x", "price": 1}\n{"event_id": "y"\n\n')
    with open(f"{scratch}/notes.txt", "w") as f:
        f.write('{"event_id": "z"}\n')
    rows = read_json_events(spark, scratch).collect()
    assert sorted((r.event_id or "-") for r in rows) == ["-", "x"]
    assert all(r.source_file.endswith("a.json") and r.landed_at is not None for r in rows)


NOTICE = "notice_id string, event_time timestamp, event_name string, bucket string, object_key string, size_bytes long"


def test_run_requests_decode_and_collapse(spark):
    t = dt.datetime(2026, 6, 1)
    notices = spark.createDataFrame([
        ("n1", t, "ObjectCreated:Put", "b", "raw/dt%3D2026-06-01/a+b%28c%29.json", 1),
        ("n1", t, "ObjectCreated:Put", "b", "raw/dt%3D2026-06-01/a+b%28c%29.json", 1),
        ("n2", t + dt.timedelta(hours=1), "ObjectCreated:CompleteMultipartUpload", "b", "raw/dt%3D2026-06-01/a+b%28c%29.json", 1),
        ("n3", t, "ObjectCreated:Put", "b", "raw/x.json.tmp", 1),
        ("n4", t, "ObjectCreated:Put", "b", "processed/x.json", 1),
        ("n5", t, "ObjectRemoved:Delete", "b", "raw/y.json", None),
        ("n6", t, "ObjectCreated:Put", "b", "raw/_SUCCESS", 0),
    ], NOTICE)
    got = [tuple(r) for r in ingest.run_requests(notices).collect()]
    assert got == [("b", "raw/dt=2026-06-01/a b(c).json", "s3://b/raw/dt=2026-06-01/a b(c).json", "s3://b/processed/", t, 2)]


def test_restart_plan(spark):
    t = dt.datetime(2026, 6, 1)
    notices = spark.createDataFrame([
        ("n1", t, "ObjectCreated:Put", "b", "raw/a.json", 1),
        ("n2", t, "ObjectCreated:Put", "b", "raw/b.json", 1),
        ("n3", t, "ObjectCreated:Put", "b", "raw/c.json", 1),
        ("n4", t + dt.timedelta(hours=1), "ObjectRemoved:Delete", "b", "raw/c.json", None),
        ("n5", t, "ObjectCreated:Put", "b", "raw/d.json", 1),
    ], NOTICE)
    runs = spark.createDataFrame([
        (1, "raw/a.json", t, t, "succeeded"),
        (2, "raw/b.json", t, t, "failed"),
        (3, "raw/b.json", t + dt.timedelta(hours=2), None, "running"),
    ], "run_id long, source_file string, started_at timestamp, finished_at timestamp, status string")
    got = sorted(tuple(r) for r in ingest.restart_plan(notices, runs).collect())
    assert got == [("raw/b.json", t, 2, "running"), ("raw/d.json", t, 0, None)]


def test_only_one_whole_object_is_an_event(spark):
    # Made-up JSON lines for the test, some deliberately broken.
    lines = ['{"event_id":"a"} junk', '{"event_id":"b"},{"event_id":"c"}', '{"event_id":"d","price":"NaN"}', '{"event_id":"e","price":"Infinity"}', ' {"event_id":"f","price":2.5} ']
    got = parse_json_lines(spark.createDataFrame([(x,) for x in lines], "line string")).collect()
    assert [(r.event_id, r.price) for r in got] == [(None, None), (None, None), ("d", None), ("e", None), ("f", 2.5)]


def test_a_percent_sign_without_an_escape_stands_for_itself(spark):
    df = spark.createDataFrame([("raw/100%+off%3D1.json",), ("a%2",), ("%E2%82%AC",)], "k string")
    assert [r[0] for r in df.select(decode_object_key("k")).collect()] == ["raw/100% off=1.json", "a%2", "€"]
