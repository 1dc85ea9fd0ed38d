"""File-by-file loads against applying the files one at a time."""

import os

import pytest
from pyspark.sql import functions as F

from clickflow import jobs
from clickflow.model import WAREHOUSE_COLUMNS
from clickflow.operators import cleaning, metrics, quality, sessions
from clickflow.plans import load
from clickflow.plans.ingest import ingest_lines, landed_lines
from clickflow.plans.warehouse import FACTS, Warehouse, load_batch
from clickflow.sources.landing import parse_json_lines
from clickflow.sources.tables import read_table
from clickflow.streaming.metrics import read_metrics, run_incremental_metrics


@pytest.fixture(scope="module")
def base(data_root):
    return f"{data_root}/sf0.001"


def _rows(df):
    return sorted(tuple(r) for r in df.select(*WAREHOUSE_COLUMNS).collect())


def _sequential(spark, base):
    """Apply landed files one at a time in landing order: the definition of the ingest."""
    lines = read_table(spark, base, "landing_lines")
    target = read_table(spark, base, "warehouse_events").select(*WAREHOUSE_COLUMNS)
    order = lines.groupBy("source_file").agg(F.min("landed_at").alias("t")).orderBy("t", "source_file").collect()
    for r in order:
        raw = parse_json_lines(lines.filter(F.col("source_file") == r["source_file"]), keep=("source_file", "landed_at"))
        clean = cleaning.clean_events(raw)
        report = quality.per_batch_quality(raw).first()
        if report is None or not report["passed"]:
            continue
        target = load.upsert(target, clean.select(*WAREHOUSE_COLUMNS)).checkpoint()
    return target


@pytest.fixture(scope="module")
def one_by_one(spark, base):
    return _rows(_sequential(spark, base))


def test_ingest_equals_sequential_application(spark, base, one_by_one):
    assert _rows(jobs.incremental_file_ingest(spark, base)) == one_by_one


def _land(lines, folder, files):
    """Write the lines of some files as JSON files, in landing order and so that later ones are newer."""
    for n, name in enumerate(files):
        path = os.path.join(folder, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        rows = lines.where(F.col("source_file") == name).orderBy("line_no").collect()
        with open(path, "w") as out:
            out.writelines(r["line"] + "\n" for r in rows)
        os.utime(path, (rows[0]["landed_at"].timestamp(), rows[0]["landed_at"].timestamp() + n / 1000))


def test_restart_reads_only_new_files(spark, base, scratch, one_by_one):
    lines = read_table(spark, base, "landing_lines")
    order = lines.groupBy("source_file").agg(F.min("landed_at").alias("t")).orderBy("t", "source_file")
    files = [r["source_file"] for r in order.collect()]
    warehouse = Warehouse(spark, f"{scratch}/warehouse")
    load_batch(warehouse, read_table(spark, base, "warehouse_events").select(*WAREHOUSE_COLUMNS))
    landing = f"{scratch}/landing"
    os.makedirs(landing)
    with open(f"{landing}/notes.txt", "w") as f:
        f.write("not an event file\n")
    half = len(files) // 2
    for part in (files[:half], files[half:], []):
        _land(lines, landing, part)
        ingest_lines(warehouse, landed_lines(spark, landing), f"{scratch}/cp", f"{scratch}/reports")
    assert _rows(warehouse.read(FACTS)) == one_by_one
    reports = spark.read.parquet(f"{scratch}/reports")
    assert reports.count() == reports.select("source_file").distinct().count() == len(files)


def test_incremental_metrics_equal_recomputing_everything(spark, base, scratch):
    lines = read_table(spark, base, "landing_lines")
    warehouse = Warehouse(spark, f"{scratch}/warehouse")
    load_batch(warehouse, read_table(spark, base, "warehouse_events").select(*WAREHOUSE_COLUMNS))
    _land(lines, f"{scratch}/landing", [r[0] for r in lines.select("source_file").distinct().collect()])
    run_incremental_metrics(warehouse, landed_lines(spark, f"{scratch}/landing", 2), f"{scratch}/m", f"{scratch}/cp")
    current = read_metrics(spark, f"{scratch}/m")
    fact = warehouse.read(FACTS)
    want_sessions = sessions.session_summary(sessions.sessionize(fact), "reconstructed_session_id").withColumnRenamed(
        "reconstructed_session_id", "session_id"
    )
    cols = want_sessions.columns
    assert sorted(tuple(r) for r in current["session_summary"].select(*cols).collect()) == sorted(
        tuple(r) for r in want_sessions.collect()
    )
    assert tuple(current["funnel"].first()) == tuple(sessions.funnel(sessions.sessionize(fact), "reconstructed_session_id").first())
    assert [tuple(r) for r in current["category_performance"].collect()] == [
        tuple(r) for r in metrics.category_performance(fact).collect()
    ]
