import datetime as dt

from pyspark.sql import functions as F

from clickflow.functions.measures import money_sum, rate_of_counts
from clickflow.operators import cleaning, quality
from clickflow.sources.landing import observed_keys


def test_rate_rounds_half_up(spark):
    df = spark.createDataFrame([(1, 32), (3, 20000), (2, 3), (0, 0), (1, 3)], "n long, d long")
    got = [r.r for r in df.select(rate_of_counts("n", "d").alias("r")).collect()]
    assert got == [0.0313, 0.0002, 0.6667, 0.0, 0.3333]


def test_money_sum_is_exact(spark):
    df = spark.createDataFrame([(0.1,), (0.2,), (None,)] * 10, "p double")
    assert df.agg(money_sum("p").alias("s")).first().s == 3.0


def test_null_rates(spark):
    df = spark.createDataFrame([(i, None if i % 7 else "s", None) for i in range(14)], "n int, session_id string, price double")
    got = {r.column_name: r.null_rate for r in quality.null_rates(df, ["session_id", "price", "n"]).collect()}
    assert got == {"session_id": 0.8571, "price": 1.0, "n": 0.0}
    one_in_32 = spark.createDataFrame([(None,)] + [("x",)] * 31, "user_id string")
    assert quality.null_rates(one_in_32, ["user_id"]).first().null_rate == 0.0313
    empty = spark.createDataFrame([], "user_id string")
    assert quality.null_rates(empty, ["user_id"]).first().null_rate == 0.0


def test_empty_text_is_not_null(spark):
    df = spark.createDataFrame([("",), (" ",), (None,), ("x",)], "user_id string")
    assert quality.null_rates(df, ["user_id"]).first().null_rate == 0.25


def test_duplicate_rate(spark):
    df = spark.createDataFrame([(str(i // 8),) for i in range(40)], "event_id string")
    assert quality.duplicate_rate(df).first().duplicate_rate == 0.875
    nulls = spark.createDataFrame([(None,), (None,), ("a",)], "event_id string")
    r = quality.duplicate_rate(nulls).first()
    assert (r.rows, r.distinct_keys, r.duplicate_rate) == (3, 2, 0.3333)


def test_invalid_type_rate(spark):
    df = spark.createDataFrame([("remove_from_cart",)] * 5 + [("PURCHASE",), ("view ",), ("",)], "event_type string")
    assert quality.invalid_type_rate(df).first().invalid_event_type_rate == 0.375
    nulls = spark.createDataFrame([("view",), ("bogus",), (None,)], "event_type string")
    assert quality.invalid_type_rate(nulls).first().invalid_event_type_rate == 0.3333


def test_schema_drift_lists_both_sides(spark):
    expected = spark.createDataFrame([("price",), ("day",), ("shop",)], "field_name string")
    drift = quality.schema_drift(quality.column_names(spark, ["shop", "Price", "age"]), expected).first()
    assert (drift.missing_columns, drift.unexpected_columns, drift.drift_detected) == (["day", "price"], ["Price", "age"], True)
    assert not quality.schema_drift(quality.column_names(spark, ["day", "shop", "price"]), expected).first().drift_detected


def test_a_file_of_empty_objects_misses_every_field(spark):
    # Made-up JSON lines for the test.
    lines = spark.createDataFrame([("f1", "{}"), ("f2", '{"price": 1}'), ("f3", "{} {}")], "source_file string, line string")
    drift = quality.schema_drift(observed_keys(lines, by=("source_file",)), quality.column_names(spark, ["price"], "field_name"), by=("source_file",))
    assert {r.source_file: r.missing_columns for r in drift.collect()} == {"f1": ["price"], "f2": []}


def test_money_adds_fractions_and_skips_what_is_no_number(spark):
    df = spark.createDataFrame([(0.004,)] * 5 + [(float("nan"),), (float("inf"),), (None,)], "p double")
    assert df.agg(money_sum("p").alias("s")).first().s == 0.02


def test_drift_on_raw_json_keys(spark):
    # Made-up JSON lines for the test.
    lines = spark.createDataFrame(
        [('{"event_id": "a", "user_id": "u", "app_version": "2"}',), ('{"event_id": "b", "user_i',), ("",)], "line string"
    )
    expected = spark.createDataFrame([("event_id",), ("user_id",), ("price",)], "field_name string")
    d = quality.schema_drift(observed_keys(lines), expected).first()
    assert d.missing_columns == ["price"] and d.unexpected_columns == ["app_version"] and d.drift_detected


def _raw(spark, n, dropped):
    t = "2026-06-01T10:00:00"
    rows = [(f"e{i}", None if i < dropped else "u", "view", 1.0, t) for i in range(n)]
    return spark.createDataFrame(rows, "event_id string, user_id string, event_type string, price double, event_timestamp string")


def _report(spark, raw):
    expected = spark.createDataFrame([("event_id",)], "field_name string")
    drift = quality.schema_drift(quality.column_names(spark, ["event_id"]), expected)
    for c in ("product_id",):
        raw = raw.withColumn(c, F.lit("P1"))
    return quality.quality_report(raw, cleaning.clean_events(raw), drift)


def test_gate_boundaries(spark):
    assert _report(spark, _raw(spark, 100, 25)).first().passed
    assert not _report(spark, _raw(spark, 100, 26)).first().passed
    assert _report(spark, _raw(spark, 0, 0)).first().passed


def test_gate_fails_on_unfillable_price(spark):
    raw = _raw(spark, 4, 0).withColumn("price", F.lit(None).cast("double"))
    rep = _report(spark, raw)
    r = quality.quality_gate(rep).first()
    assert r.max_clean_null_rate == 1.0 and not r.passed


def test_report_shape(spark):
    r = _report(spark, _raw(spark, 32, 1)).first()
    assert r.raw_row_count == 32 and r.clean_row_count == 31 and r.rows_dropped == 1 and r.rows_dropped_pct == 0.0313
    assert r.null_rates_raw["user_id"] == 0.0313 and r.null_rates_clean == {"user_id": 0.0, "event_timestamp": 0.0, "price": 0.0}
    dt.datetime.fromisoformat(r.run_timestamp)


def test_per_file_quality_matches_cleaning_each_file(spark, data_root):
    raw = spark.read.parquet(f"{data_root}/sf0.01/raw_events.parquet")
    per_file = {r.source_file: r for r in quality.per_batch_quality(raw).collect()}
    some = sorted(per_file)[:3]
    for f in some:
        batch = raw.filter(F.col("source_file") == f)
        clean = cleaning.clean_events(batch)
        assert per_file[f].clean_rows == clean.count()
        assert per_file[f].raw_rows == batch.count()


def test_report_fields_are_canonical_json(spark):
    import json

    from clickflow.sinks.writers import report_fields

    report = spark.createDataFrame(
        [("t", 3, 0.0008, 1.0, {"b": 0.0313, "a": 0.0}, ["x"], [], True, None)],
        "run_timestamp string, rows bigint, small double, one double, rates map<string,double>, "
        "missing array<string>, extra array<string>, passed boolean, note string",
    )
    got = {r.field: r.value_json for r in report_fields(report, "r").collect()}
    assert got == {
        "rows": "3", "small": "0.0008", "one": "1.0", "rates": '{"a":0.0,"b":0.0313}',
        "missing": '["x"]', "extra": "[]", "passed": "true", "note": "null",
    }
    for text in got.values():
        json.loads(text)
