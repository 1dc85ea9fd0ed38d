import datetime as dt
import json
import os

import pytest
from pyspark.sql import types as T

from clickflow.model import RAW_EVENT_SCHEMA
from clickflow.operators import cleaning
from clickflow.plans.batch import QualityGateFailed, check_batch, run_batch_from_json
from clickflow.sinks.writers import write_table

PROVENANCE_FIELDS = [T.StructField("source_file", T.StringType()), T.StructField("landed_at", T.TimestampType())]


def write_lines(path, rows, extra=()):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as f:
        for r in rows:
            f.write(json.dumps(r) + "\n")
        for line in extra:
            f.write(line + "\n")


def event(i, user="u1", etype="view", price=10.0, ts="2026-06-01T10:00:00", session="s1"):
    return {"event_id": f"e{i}", "user_id": user, "session_id": session, "event_type": etype, "product_id": "P1",
            "category": "c", "price": price, "event_timestamp": ts}


def test_passing_batch_publishes_everything(spark, scratch):
    # Made-up event lines for the test, with one extra key and one broken line.
    rows = [event(i, etype="purchase" if i == 3 else "view") for i in range(10)]
    rows[0]["app_version"] = "2.0"
    write_lines(f"{scratch}/in/raw/a.json", rows, extra=['{"event_id": "x', ""])
    out = f"{scratch}/out"
    result = run_batch_from_json(spark, f"{scratch}/in", out)
    assert result.passed
    for name in ("fact_events", "session_summary", "daily_active_users", "category_performance", "rejected_rows"):
        assert os.path.isdir(f"{out}/{name}"), name
    report = spark.read.json(f"{out}/data_quality_report").first()
    assert report.raw_row_count == 11 and report.clean_row_count == 10
    assert report.unexpected_columns == ["app_version"] and report.drift_detected
    assert spark.read.parquet(f"{out}/fact_events").count() == 10
    funnel = spark.read.json(f"{out}/funnel_report").first()
    assert (funnel.view_sessions, funnel.purchase_sessions) == (1, 1)


def test_failing_gate_publishes_only_the_report(spark, scratch):
    rows = [event(i, user=None if i < 3 else "u1") for i in range(10)]
    write_lines(f"{scratch}/in/raw/a.json", rows)
    out = f"{scratch}/out"
    with pytest.raises(QualityGateFailed):
        run_batch_from_json(spark, f"{scratch}/in", out)
    assert os.path.isdir(f"{out}/data_quality_report")
    assert not spark.read.json(f"{out}/data_quality_report").first().passed
    for name in ("fact_events", "session_summary", "daily_active_users", "category_performance"):
        assert not os.path.exists(f"{out}/{name}"), name


def test_report_only_mode_publishes_despite_gate(spark, scratch):
    rows = [event(i, user=None if i < 3 else "u1") for i in range(10)]
    write_lines(f"{scratch}/in/raw/a.json", rows)
    result = run_batch_from_json(spark, f"{scratch}/in", f"{scratch}/out", enforce=False)
    assert not result.passed and spark.read.parquet(result.fact_path).count() == 7


def test_cli_exit_status(spark, scratch):
    from clickflow import cli

    write_lines(f"{scratch}/good/raw/a.json", [event(i) for i in range(5)])
    write_lines(f"{scratch}/bad/raw/a.json", [event(i, user=None) for i in range(5)])
    assert cli.main(["batch", "--input", f"{scratch}/good", "--output", f"{scratch}/out1"]) == 0
    assert cli.main(["batch", "--input", f"{scratch}/bad", "--output", f"{scratch}/out2"]) == 2
    assert os.path.isdir(f"{scratch}/out2/data_quality_report") and not os.path.exists(f"{scratch}/out2/fact_events")


def _raw(spark, rows):
    """Made-up raw rows: (event_id, user_id, event_type, price, landing hour)."""
    rows = [(i, u, "s", t, "P1", "c", p, "2026-06-01T10:00:00", "f", dt.datetime(2026, 6, 2, h)) for i, u, t, p, h in rows]
    return spark.createDataFrame(rows, T.StructType([*RAW_EVENT_SCHEMA.fields, *PROVENANCE_FIELDS]))


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


ROWS = [("a", "u", "view", 1.0, 1), ("a", "u", "view", 1.0, 1), ("a", "u", "view", 3.0, 2), ("a", None, "view", 9.0, 3),
        ("b", "u", "view", None, 1), ("c", "u", "odd", 1.0, 1), ("c", None, "odd", 1.0, 1), (None, "u", "view", 5.0, 1),
        (None, "v", "view", 5.0, 1), ("d", "u", "view", 2.0, 1)]


def test_quarantine_shuffles_only_repeated_keys(spark, scratch):
    raw = write_table(_raw(spark, ROWS), f"{scratch}/raw")
    assert "Exchange" not in _plan(cleaning.invalid_rows(raw))
    hashes = write_table(cleaning.repeated_key_hashes(cleaning.key_survivors(raw)), f"{scratch}/hashes")
    repeated = cleaning.valid_rows_of(raw, hashes)
    assert "Exchange hashpartitioning" not in _plan(repeated)
    assert sorted(str(r.event_id) for r in repeated.collect()) == ["None", "None", "a", "a", "a"]
    names = spark.createDataFrame([("event_id",)], "key string")
    checked = check_batch(spark, raw, f"{scratch}/out", names, names.withColumnRenamed("key", "field_name"))
    got = sorted((str(r.event_id), str(r.user_id), r.price, r.reason) for r in checked.rejected.collect())
    assert got == [("None", "u", 5.0, "duplicate"), ("a", "None", 9.0, "missing_user"), ("a", "u", 1.0, "duplicate"),
                   ("a", "u", 1.0, "duplicate"), ("c", "None", 1.0, "missing_user"), ("c", "u", 1.0, "invalid_event_type")]
    assert sorted((str(r.event_id), r.price) for r in checked.clean.collect()) == [("None", 5.0), ("a", 3.0), ("b", 3.0), ("d", 2.0)]


def test_published_tables_are_stored_compactly(spark, scratch):
    write_lines(f"{scratch}/in/raw/a.json", [event(i) for i in range(5)])
    result = run_batch_from_json(spark, f"{scratch}/in", f"{scratch}/out")
    files = [f for _, _, names in os.walk(result.fact_path) for f in names if f.endswith(".parquet")]
    assert files and all(f.endswith(".zstd.parquet") for f in files)


def test_gate_moves_whole_rows_once(spark, scratch):
    raw = write_table(_raw(spark, ROWS), f"{scratch}/raw")
    survivors = cleaning.key_survivors(raw)
    assert _plan(survivors).count("Exchange") == 1
    got = sorted((str(r.event_id), r.price, r["__valid_copies"]) for r in survivors.fillna(0.0, ["price"]).collect())
    assert got == [("None", 5.0, 2), ("a", 3.0, 3), ("b", 0.0, 1), ("c", 0.0, 0), ("d", 2.0, 1)]


def test_report_figures_come_from_stored_survivors(spark, scratch):
    raw = write_table(_raw(spark, ROWS), f"{scratch}/raw")
    names = spark.createDataFrame([("event_id",)], "key string")
    checked = check_batch(spark, raw, f"{scratch}/out", names, names.withColumnRenamed("key", "field_name"))
    report = checked.report.first()
    assert (report.raw_row_count, report.clean_row_count, report.duplicate_rate_raw) == (10, 4, 0.5)
    assert report.invalid_event_type_rate_raw == 0.2 and not report.passed
    assert "survivors" in checked.clean.inputFiles()[0]
