"""Catching up after a stop: every landed file that no run has loaded yet."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.model import WAREHOUSE_COLUMNS
from clickflow.operators.cleaning import clean_events
from clickflow.operators.quality import per_batch_quality
from clickflow.plans.ingest import FILE, latest_file_rows, restart_plan
from clickflow.plans.warehouse import FACTS, Warehouse, refresh_metrics

#: Every run of a file so far, and the quality figures of the files of the last run.
RUN_LOG, FILE_QUALITY = "ingest_log", "file_quality"


def catch_up(warehouse: Warehouse, notices: DataFrame, raw: DataFrame) -> DataFrame:
    """Load the pending files into the facts, publish the metrics and log each file's run.

    ``raw`` holds the rows of all files with ``source_file`` and ``landed_at``.
    Each file is cleaned and judged alone. One that fails is skipped and stays
    pending. Of several files that hold an event the last to land wins, as if
    they were loaded one after another. Facts, metrics, quality figures and log
    change in one commit: a run that stops before it has loaded nothing, and the
    next one takes up the same files.

    Returns one row per pending file: source_file, raw_rows, clean_rows and
    status. A file without rows succeeds.
    """
    change = warehouse.begin()
    log, started = change.read(RUN_LOG), F.lit(warehouse.spark.sql("select current_timestamp()").first()[0])
    pending = restart_plan(notices, log).select(FILE, "landed_at").checkpoint()
    rows = raw.join(pending, FILE, "left_semi")
    change.replace(FILE_QUALITY, per_batch_quality(rows, FILE))
    quality = change.read(FILE_QUALITY)

    clean = clean_events(rows.join(quality.where("passed"), FILE, "left_semi"), by=(FILE,))
    # A file lands when its first notice says so, whatever its rows say.
    batch = latest_file_rows(clean.drop("landed_at").join(pending, FILE)).select(*WAREHOUSE_COLUMNS)
    change.upsert(FACTS, batch)
    refresh_metrics(change)

    count = {c: F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("raw_rows", "clean_rows")}
    status = F.when(F.col("passed") | F.col("passed").isNull(), "succeeded").otherwise("failed").alias("status")
    runs = pending.select(FILE).join(quality.select(FILE, *count, "passed"), FILE, "left").select(FILE, *count.values(), status)
    last = log.agg(F.coalesce(F.max("run_id"), F.lit(0))).first()[0]
    logged = runs.select(
        (F.monotonically_increasing_id() + last + 1).alias("run_id"),
        FILE,
        started.alias("started_at"),
        F.current_timestamp().alias("finished_at"),
        "status",
    )
    change.replace(RUN_LOG, log.unionByName(logged))
    change.commit()
    return runs
