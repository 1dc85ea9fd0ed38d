import datetime as dt

import pytest
from pyspark.sql import functions as F

from clickflow.operators import cleaning
from clickflow.operators.faults import as_raw_rows, inject_faults, utc_text

T = "2026-06-01T10:00:00"


def test_time_text_followed_by_a_line_break_is_invalid(spark):
    rows = [("2026-06-09T07:08:09\n",), ("2026-06-09T07:08:09Z\n",), ("yesterday",), ("2026-06-09T07:08:09",)]
    got = cleaning.parse_timestamps(spark.createDataFrame(rows, "event_timestamp string")).collect()
    assert [r.event_timestamp for r in got] == [None, None, None, dt.datetime(2026, 6, 9, 7, 8, 9)]


def test_parse_timestamps_strict_iso(spark):
    # Made-up time texts for the test, valid ones and deliberately malformed ones.
    cases = [
        ("2026-06-01T10:00:00", dt.datetime(2026, 6, 1, 10)),
        ("2026-06-01 10:00:00", dt.datetime(2026, 6, 1, 10)),
        ("2026-06-01T10:00:00.123", dt.datetime(2026, 6, 1, 10, 0, 0, 123000)),
        ("2026-06-01T10:00:00.123456", dt.datetime(2026, 6, 1, 10, 0, 0, 123456)),
        ("2026-06-01T10:00:00Z", dt.datetime(2026, 6, 1, 10)),
        ("2026-06-01T23:30:00-02:00", dt.datetime(2026, 6, 2, 1, 30)),
        ("2026-06-01T10:00:00+02:00", dt.datetime(2026, 6, 1, 8)),
        ("", None),
        ("2026-06-31T10:00:00", None),
        ("2026-02-30T10:00:00", None),
        ("2026-06-01T10:00:00.1234567", None),
        (" 2026-06-01T10:00:00", None),
        ("2026-06-01T10:00:00 ", None),
        ("2026-06-01", None),
        ("2026-06-01T10:00", None),
        ("ｖｉｅｗ", None),
        (None, None),
    ]
    df = spark.createDataFrame([(str(i), s) for i, (s, _) in enumerate(cases)], "event_id string, event_timestamp string")
    got = {r.event_id: r.event_timestamp for r in cleaning.parse_timestamps(df).collect()}
    assert got == {str(i): want for i, (_, want) in enumerate(cases)}


def test_parsing_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([("e", "2026-06-01T23:30:00")], "event_id string, event_timestamp string")
        out = cleaning.add_date_partitions(cleaning.parse_timestamps(df))
        r = out.select(F.unix_seconds("event_timestamp").alias("s"), "event_date", "day").first()
        assert r.s == int(dt.datetime(2026, 6, 1, 23, 30, tzinfo=dt.timezone.utc).timestamp())
        assert r.event_date == dt.date(2026, 6, 1) and r.day == 1
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_date_parts_follow_utc_after_offset(spark):
    df = spark.createDataFrame([("e", "2026-06-01T23:30:00-02:00"), ("f", "bad")], "event_id string, event_timestamp string")
    rows = {r.event_id: r for r in cleaning.add_date_partitions(cleaning.parse_timestamps(df)).collect()}
    assert (rows["e"].event_date, rows["e"].year, rows["e"].month, rows["e"].day) == (dt.date(2026, 6, 2), 2026, 6, 2)
    assert (rows["f"].event_date, rows["f"].year) == (None, None)


def test_only_attributable_rows_of_allowed_types_are_kept(spark):
    seen = dt.datetime(2026, 6, 14, 8, 30)
    kinds = ["view", "add_to_cart", "remove_from_cart", "purchase", "PURCHASE", " view", "wishlist_add", "", None]
    rows = [("U000031", kind, seen, -3.5) for kind in kinds] + [("", "view", seen, None), (None, "purchase", seen, 2.0), ("U000032", "view", None, 2.0)]
    kept = cleaning.drop_invalid_rows(spark.createDataFrame(rows, "user_id string, event_type string, event_timestamp timestamp, price double"))
    assert [tuple(r) for r in kept.collect()] == [*rows[:4], rows[9]]


def test_dedupe_keeps_one_row_of_each_key_and_of_the_missing_one(spark):
    rows = [(key, copy) for key in ("k7", "k8", None) for copy in range(4)]
    out = cleaning.dedupe_events(spark.createDataFrame(rows, "event_id string, price int"))
    assert sorted(str(r.event_id) for r in out.collect()) == ["None", "k7", "k8"]


def test_dedupe_prefers_latest_landing(spark):
    schema = "event_id string, price double, landed_at timestamp"
    df = spark.createDataFrame(
        [("e1", 10.0, dt.datetime(2026, 6, 2)), ("e1", 12.0, dt.datetime(2026, 6, 3)), ("e1", 11.0, dt.datetime(2026, 6, 1))],
        schema,
    )
    assert [r.price for r in cleaning.dedupe_events(df).collect()] == [12.0]


def test_missing_prices_come_from_the_product_or_else_the_batch(spark):
    # P00007 has four prices, P00009 one; all five in order: 1.5, 4, 6, 8, 70.
    priced = [("P00007", 8.0), ("P00007", 1.5), ("P00007", 6.0), ("P00007", 4.0), ("P00009", 70.0)]
    rows = spark.createDataFrame(priced + [("P00007", None), ("P00009", None), ("P00011", None), (None, None)], "product_id string, price double")
    got = [(r.product_id, r.price) for r in cleaning.impute_price(rows).collect()]
    assert sorted(got, key=str) == sorted(priced + [("P00007", 4.0), ("P00009", 70.0), ("P00011", 6.0), (None, 6.0)], key=str)


def test_impute_price_all_null_stays_null(spark):
    df = spark.createDataFrame([("a", "P1", None), ("b", None, None)], "event_id string, product_id string, price double")
    assert [r.price for r in cleaning.impute_price(df).collect()] == [None, None]


def test_impute_price_leaves_no_gap_while_any_price_is_known(spark):
    rows = [(f"P{i % 7}", None if i % 3 else float(i)) for i in range(63)] + [(None, None), ("P99", None)]
    out = cleaning.impute_price(spark.createDataFrame(rows, "product_id string, price double"))
    assert out.count() == 65 and out.filter("price is null").count() == 0


def test_clean_events_keeps_the_latest_usable_copy(spark):
    schema = "event_id string, user_id string, event_type string, product_id string, price double, event_timestamp string, landed_at timestamp"
    first, second = dt.datetime(2026, 6, 5), dt.datetime(2026, 6, 6)
    rows = [
        ("x", "ann", "add_to_cart", "P5", 7.5, "2026-06-04T23:59:59Z", first),
        ("x", "ann", "purchase", "P5", 6.5, "2026-06-04T23:59:59Z", second),
        ("y", "bob", "remove_from_cart", "P5", None, "2026-06-04 12:00:00", first),
        ("z", "bob", "gift", "P5", 1.0, "2026-06-04 12:00:00", first),
        ("w", "bob", "view", "P5", 1.0, "2026-06-31 12:00:00", first),
    ]
    out = cleaning.clean_events(spark.createDataFrame(rows, schema))
    assert sorted((r.event_id, r.event_type, r.price, r.day) for r in out.collect()) == [("x", "purchase", 6.5, 4), ("y", "remove_from_cart", 6.5, 4)]


def test_invalid_copy_never_displaces_valid(spark):
    schema = "event_id string, user_id string, event_type string, price double, event_timestamp string, landed_at timestamp"
    rows = [("e1", "u1", "view", 5.0, T, dt.datetime(2026, 6, 1)), ("e1", None, "view", 5.0, T, dt.datetime(2026, 6, 5))]
    out = cleaning.clean_events(spark.createDataFrame(rows, schema))
    assert [(r.event_id, r.user_id) for r in out.collect()] == [("e1", "u1")]


def test_cleaning_twice_equals_once(spark, data_root):
    raw = spark.read.parquet(f"{data_root}/sf0.001/raw_events.parquet")
    once = cleaning.clean_events(raw)
    again = cleaning.clean_events(
        once.select(*raw.columns[:7], F.date_format("event_timestamp", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").alias("event_timestamp"),
                    "source_file", "landed_at")
    )
    assert once.count() == again.count()
    assert once.select("event_id", "price").exceptAll(again.select("event_id", "price")).count() == 0


def test_rejected_rows_complement_clean(spark, data_root):
    raw = spark.read.parquet(f"{data_root}/odd/raw_events.parquet")
    clean = cleaning.clean_events(raw)
    rejected = cleaning.rejected_rows(raw)
    assert clean.count() + rejected.count() == raw.count()
    both = clean.select("event_id").unionAll(rejected.select("event_id"))
    assert both.exceptAll(raw.select("event_id")).count() == 0
    assert raw.select("event_id").exceptAll(both).count() == 0
    reasons = {r.reason for r in rejected.select("reason").distinct().collect()}
    assert reasons <= {"missing_user", "bad_timestamp", "invalid_event_type", "duplicate"}


def test_rejected_rows_first_reason_and_copies(spark):
    # Made-up rows for the test, each broken in one way.
    schema = "event_id string, user_id string, event_type string, event_timestamp string, landed_at timestamp"
    d1 = dt.datetime(2026, 6, 1)
    rows = [
        ("a", None, "bogus", "bad", d1),
        ("b", "u", "bogus", "bad", d1),
        ("c", "u", None, T, d1),
        ("d", "u", "view", T, d1),
        ("d", "u", "view", T, d1),
        ("d", "u", "view", T, d1),
    ]
    got = sorted((r.event_id, r.reason) for r in cleaning.rejected_rows(spark.createDataFrame(rows, schema)).collect())
    assert got == [("a", "missing_user"), ("b", "bad_timestamp"), ("c", "invalid_event_type"), ("d", "duplicate"), ("d", "duplicate")]


def test_price_fill_audit_sources(spark):
    df = spark.createDataFrame(
        [("a", "P1", 10.0), ("b", "P1", None), ("c", "P9", None)], "event_id string, product_id string, price double"
    )
    got = {r.event_id: (r.filled_price, r.source) for r in cleaning.price_fill_audit(df).collect()}
    assert got == {"b": (10.0, "product"), "c": (10.0, "batch")}
    none = spark.createDataFrame([("x", "P1", None)], "event_id string, product_id string, price double")
    assert [(r.filled_price, r.source) for r in cleaning.price_fill_audit(none).collect()] == [(None, "none")]


def test_inject_faults_shares_and_determinism(spark, data_root):
    facts = spark.read.parquet(f"{data_root}/sf0.1/warehouse_events.parquet")
    n = facts.count()
    out = inject_faults(as_raw_rows(facts), 0.05, 7).cache()
    counts = {r.fault: r["count"] for r in out.groupBy("fault").count().collect()}
    for name, share in (("null_user", 0.015), ("bad_timestamp", 0.015), ("null_price", 0.01), ("duplicate", 0.01)):
        assert abs(counts.get(name, 0) / n - share) <= 0.1 * share + 3 / n**0.5, name
    assert out.count() == n + counts["duplicate"]
    again = inject_faults(as_raw_rows(facts), 0.05, 7)
    assert out.exceptAll(again).count() == 0


def test_utc_text(spark):
    df = spark.createDataFrame([(dt.datetime(2026, 6, 1, 3, 4, 5, 600000),)], "t timestamp")
    assert df.select(utc_text("t").alias("s")).first().s == "2026-06-01T03:04:05"


def test_clean_from_versions_equals_clean_events(spark, data_root):
    raw = spark.read.parquet(f"{data_root}/odd/raw_events.parquet")
    direct = cleaning.clean_events(raw)
    versions = cleaning.raw_versions(raw)
    via = cleaning.clean_from_survivors(cleaning.version_survivors(versions)).select(*direct.columns)
    assert direct.exceptAll(via).count() == 0 and via.exceptAll(direct).count() == 0


@pytest.mark.parametrize("prices", [[], [5.0], [1.0, 2.0], [3.0, 1.0, 2.0], [0.01, 0.02, 0.02, 900.0], [-5.0, -1.0, 0.0, 2.0], [float("nan"), 1.0, 1.0], [1e-9, 1e300, 7.0, 7.5, 7.25]])
def test_batch_median_is_the_lower_middle_price(spark, prices):
    rows = spark.createDataFrame([("x", None, None)] + [(str(i), f"P{i}", p) for i, p in enumerate(prices)], "event_id string, product_id string, price double")
    filled = cleaning.impute_price(rows).where("event_id = 'x'").first()["price"]
    ordered = sorted(prices, key=lambda p: (p != p, p))
    assert filled == (ordered[(len(prices) - 1) // 2] if prices else None)
