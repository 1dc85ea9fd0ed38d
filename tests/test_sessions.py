import datetime as dt

from pyspark.sql import functions as F

from clickflow.operators import metrics, sessions

D = dt.datetime(2026, 6, 1)


def at(h, m=0, s=0, us=0):
    return D.replace(hour=h, minute=m, second=s, microsecond=us)


def labels(spark, rows, **kw):
    df = spark.createDataFrame(rows, "event_id string, user_id string, event_timestamp timestamp")
    return {r.event_id: r.reconstructed_session_id for r in sessions.sessionize(df, **kw).collect()}


def test_only_a_gap_over_half_an_hour_starts_a_session(spark):
    minutes = [0, 29, 58, 89, 90, 200]
    got = labels(spark, [(str(m), "kim", at(6) + dt.timedelta(minutes=m)) for m in minutes])
    assert [got[str(m)] for m in minutes] == ["kim_1", "kim_1", "kim_1", "kim_2", "kim_2", "kim_3"]


def test_events_at_one_moment_belong_to_their_users(spark):
    got = labels(spark, [(user + str(i), user, at(15, 20 * i)) for user in ("lee", "max", "noa") for i in range(3)])
    assert got == {user + str(i): f"{user}_1" for user in ("lee", "max", "noa") for i in range(3)}


def test_boundaries_in_whole_seconds(spark):
    rows = [
        ("a", "u", at(10)),
        ("b", "u", at(10, 30)),  # 1800 s: same session
        ("c", "u", at(11, 0, 1)),  # 1801 s: new session
        ("d", "u", at(12, 0, 0, 100000)),
        ("e", "u", at(12, 30, 0, 900000)),  # 10:00:00.1 -> 10:30:00.9 style: 1800 whole seconds
        ("f", "u", at(12, 30, 0, 900000)),  # tied time shares the session
    ]
    got = labels(spark, rows)
    assert got == {"a": "u_1", "b": "u_1", "c": "u_2", "d": "u_3", "e": "u_3", "f": "u_3"}


def test_split_scan_matches_single_window(spark, data_root):
    clean = spark.read.parquet(f"{data_root}/sf0.01/warehouse_events.parquet")
    for slice_seconds in (60, 900, 1801, 86400):
        a = sessions.sessionize(clean, slice_seconds=slice_seconds).select("event_id", "event_timestamp", "user_id", "reconstructed_session_id")
        b = sessions.sessionize_single_window(clean).select("event_id", "event_timestamp", "user_id", "reconstructed_session_id")
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_sessions_cross_midnight_and_span_slices(spark):
    rows = [("a", "u", D.replace(hour=23, minute=50)), ("b", "u", D + dt.timedelta(days=1, minutes=10)),
            ("c", "u", D + dt.timedelta(days=1, minutes=39))]
    assert labels(spark, rows, slice_seconds=300) == {"a": "u_1", "b": "u_1", "c": "u_1"}


def test_agrees_with_session_window(spark, data_root):
    clean = spark.read.parquet(f"{data_root}/sf0.01/warehouse_events.parquet")
    ours = sessions.sessionize(clean).groupBy("reconstructed_session_id").agg(F.count(F.lit(1)).alias("n"))
    sec = clean.withColumn("t", F.timestamp_seconds(F.unix_seconds("event_timestamp")))
    theirs = sec.groupBy("user_id", F.session_window("t", "1800 seconds")).agg(F.count(F.lit(1)).alias("n"))
    assert ours.count() == theirs.count()
    assert sorted(r.n for r in ours.collect()) == sorted(r.n for r in theirs.collect())


def test_event_counts_sum_to_rows(spark, data_root):
    clean = spark.read.parquet(f"{data_root}/sf0.01/warehouse_events.parquet")
    s = sessions.session_summary(sessions.sessionize(clean), "reconstructed_session_id")
    assert s.agg(F.sum("event_count")).first()[0] == clean.count()


def test_session_summary_adds_up_purchases_only(spark):
    schema = "session_id string, user_id string, event_type string, price double, event_timestamp timestamp"
    bought = [("cart", "kim", "purchase", 3.35, at(8, 0, i)) for i in range(1, 4)]
    rows = [("cart", "kim", "add_to_cart", 99.0, at(8)), *bought, ("look", "kim", "remove_from_cart", 4.0, at(21, 7))]
    got = {r.session_id: r for r in sessions.session_summary(spark.createDataFrame(rows, schema)).collect()}
    assert (got["cart"].converted, got["cart"].session_revenue, got["cart"].session_duration_sec) == (True, 10.05, 3)
    assert (got["look"].converted, got["look"].session_revenue, got["look"].session_duration_sec) == (False, 0.0, 0)


def test_shared_session_gives_two_rows_with_same_bounds(spark):
    schema = "session_id string, user_id string, event_type string, price double, event_timestamp timestamp"
    rows = [("s", "u1", "view", 1.0, at(10)), ("s", "u2", "view", 1.0, at(11)), (None, "u3", "view", 1.0, at(9))]
    out = sessions.session_summary(spark.createDataFrame(rows, schema)).filter("session_id = 's'").collect()
    assert len(out) == 2 and {(r.session_start, r.session_end) for r in out} == {(at(10), at(11))}


def test_funnel_flags_and_empty_input(spark):
    schema = "session_id string, event_type string"
    rows = [("a", "purchase"), ("b", "view"), ("b", "add_to_cart"), ("c", "remove_from_cart"), (None, "view")]
    r = sessions.funnel(spark.createDataFrame(rows, schema)).first()
    assert (r.view_sessions, r.cart_sessions, r.purchase_sessions) == (2, 1, 1)
    e = sessions.funnel(spark.createDataFrame([], schema)).collect()
    assert [tuple(x) for x in e] == [(0, 0, 0)]


def test_latency_runs_to_the_next_purchase_after_the_first_cart(spark):
    schema = "session_id string, product_id string, event_type string, event_timestamp timestamp"
    rows = [("s", "P1", "purchase", at(9)), ("s", "P1", "add_to_cart", at(9, 10)), ("s", "P1", "purchase", at(9, 12)),
            ("s", "P1", "purchase", at(9, 30)), ("s", "P2", "purchase", at(9)), ("s", "P2", "add_to_cart", at(9, 1))]
    out = metrics.cart_to_purchase_latency(spark.createDataFrame(rows, schema)).collect()
    assert [(r.product_id, r.latency_sec) for r in out] == [("P1", 120)]


def test_daily_and_category_figures_worked_by_hand(spark):
    schema = "event_date date, user_id string, category string, event_type string, price double"
    rows = [(D.date(), "kim", "toys", "view", 5.0), (D.date(), "kim", "toys", "purchase", 4.5), (D.date(), "lee", "toys", "purchase", None),
            (D.date() + dt.timedelta(days=1), "lee", "books", "view", 8.0)]
    df = spark.createDataFrame(rows, schema)
    daily = [(r.event_date.day, r.dau, r.event_count, r.revenue) for r in metrics.daily_active_users(df).orderBy("event_date").collect()]
    assert daily == [(1, 2, 3, 4.5), (2, 1, 1, 0.0)]
    category = {r.category: r.asDict() for r in metrics.category_performance(df).collect()}
    assert category["toys"]["revenue"] == 4.5 and category["books"]["revenue"] == 0.0
