"""Plan properties: no Python evaluation, filters and pruning reach the scan, lazy operators."""

import datetime as dt

from clickflow import jobs
from clickflow.operators import cleaning


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_nodes_in_jobs(spark, data_root):
    base = f"{data_root}/sf0.001"
    for name in ("clean_events", "sessionize", "session_summary", "quality_report", "rejected_rows", "upsert_events",
                 "json_landing_scan", "per_file_quality_report", "category_performance"):
        p = plan(getattr(jobs, name)(spark, base))
        assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p and "PythonUDF" not in p, name


def test_cleaning_filters_reach_the_scan(spark, data_root):
    p = plan(jobs.drop_invalid_rows(spark, f"{data_root}/sf0.001"))
    assert "PushedFilters: [IsNotNull(user_id), IsNotNull(event_type), In(event_type" in p


def test_metrics_read_only_needed_columns(spark, data_root):
    raw = spark.read.parquet(f"{data_root}/sf0.001/warehouse_events.parquet")
    from clickflow.operators import metrics

    p = plan(metrics.daily_active_users(raw))
    scan = [line for line in p.splitlines() if "FileScan" in line][0]
    assert "ReadSchema: struct<user_id:string,event_type:string,price:double,event_date:date>" in scan


def test_partition_filters_prune(spark, scratch, data_root):
    from clickflow.plans.load import write_partitioned
    from pyspark.sql import functions as F

    path = f"{scratch}/fact"
    write_partitioned(spark.read.parquet(f"{data_root}/sf0.001/warehouse_events.parquet"), path)
    p = plan(spark.read.parquet(path).filter((F.col("year") == 2026) & (F.col("month") == 6) & (F.col("day") == 3)))
    assert "PartitionFilters: [isnotnull(year" in p and "(day#" in p


def test_building_operators_starts_no_job(spark):
    tracker = spark.sparkContext.statusTracker()
    before = len(tracker.getJobIdsForGroup(None))
    df = spark.createDataFrame(
        [("e", "u", "view", "P1", 1.0, "2026-06-01T10:00:00", dt.datetime(2026, 6, 1))],
        "event_id string, user_id string, event_type string, product_id string, price double, event_timestamp string, landed_at timestamp",
    )
    cleaning.clean_events(df)
    cleaning.rejected_rows(df)
    assert len(tracker.getJobIdsForGroup(None)) == before
