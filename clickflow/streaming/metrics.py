"""Session, funnel and category metrics kept current from file-by-file upserts.

Each micro-batch of landed files is cleaned per file and gated
(:func:`clickflow.plans.ingest.prepare_files`), staged once and upserted into
the fact table. Then only what the batch can have changed is recomputed:

* category figures per day, for the day partitions the upsert touched (batch
  days and days that lost a replaced row), replacing those days of a
  ``category_daily`` table; ``category_performance`` is then summed from that
  small table;
* gap-derived sessions of the users whose events changed (batch users and
  users of replaced rows). A late event can merge two sessions or split one
  and so renumber the user's later sessions, so each touched user's sessions
  are rebuilt from all of that user's events and replace the user's rows in
  a ``sessions`` table bucketed by a hash of the user. Every rewritten day and
  bucket also gets one row without events, which readers leave out, so that one
  whose last event is gone is replaced too;
* the funnel over derived sessions, recounted from the per-session flags kept
  in that table.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickflow.model import EVENT_KEY, FUNNEL_STAGES, RAW_EVENT_SCHEMA
from clickflow.operators.metrics import category_daily_trend
from clickflow.operators.sessions import session_summary, sessionize
from clickflow.functions.measures import money_sum, rate_of_counts
from clickflow.plans.ingest import FILE, prepare_files
from clickflow.plans.load import _path_exists
from clickflow.plans.warehouse import FACTS, Warehouse, load_batch
from clickflow.sources.landing import parse_json_lines
from clickflow.streaming.common import run_available, write_batch_partitions
from clickflow.workspace import fresh_dir


def _bucket(col: str, buckets: int):
    return F.pmod(F.xxhash64(F.col(col)), F.lit(buckets)).cast("int")


def _sessions_of(events: DataFrame, buckets: int) -> DataFrame:
    labelled = sessionize(events)
    summary = session_summary(labelled, "reconstructed_session_id")
    flags = labelled.groupBy("reconstructed_session_id").agg(
        *[F.bool_or(F.col("event_type") == t).alias(name) for name, t in FUNNEL_STAGES]
    )
    return summary.join(flags, "reconstructed_session_id").withColumn("user_bucket", _bucket("user_id", buckets))


def rebuild_metrics(warehouse: Warehouse, metrics_root: str, buckets: int = 64) -> None:
    """Compute every metric table from the whole fact table (the starting point)."""
    fact = warehouse.read(FACTS)
    category_daily_trend(fact).write.mode("overwrite").partitionBy("event_date").parquet(f"{metrics_root}/category_daily")
    _sessions_of(fact, buckets).write.mode("overwrite").partitionBy("user_bucket").parquet(f"{metrics_root}/sessions")


def refresh_metrics(
    warehouse: Warehouse,
    metrics_root: str,
    touched_days: list,
    touched_users: DataFrame,
    buckets: int = 64,
) -> None:
    """Recompute category days and derived sessions affected by one upsert."""
    spark, fact = warehouse.spark, warehouse.read(FACTS)
    if touched_days:
        days = fact.filter(F.struct("year", "month", "day").isin([F.struct(F.lit(y), F.lit(m), F.lit(d)) for y, m, d in touched_days]))
        none = spark.createDataFrame([(date(*d), 0) for d in touched_days], "event_date date, total_events long")
        fresh = category_daily_trend(days).unionByName(none, allowMissingColumns=True)
        write_batch_partitions(fresh, f"{metrics_root}/category_daily", ["event_date"])
    users = touched_users.distinct().withColumn("user_bucket", _bucket("user_id", buckets))
    user_buckets = [r["user_bucket"] for r in users.select("user_bucket").distinct().collect()]
    if not user_buckets:
        return
    events = fact.join(users.select("user_id"), "user_id", "left_semi")
    fresh = _sessions_of(events, buckets)
    sessions_path = f"{metrics_root}/sessions"
    old = spark.read.parquet(sessions_path).filter(F.col("user_bucket").isin(user_buckets)).filter("reconstructed_session_id is not null")
    kept = old.join(users.select("user_id"), "user_id", "left_anti")
    # The new bucket content is staged as a table first: the overwrite below
    # replaces the very files it is computed from.
    staged = fresh_dir(spark, "session_buckets")
    none = spark.createDataFrame([(b,) for b in user_buckets], "user_bucket int")
    kept.unionByName(fresh).unionByName(none, allowMissingColumns=True).write.parquet(staged)
    write_batch_partitions(spark.read.parquet(staged), sessions_path, ["user_bucket"])


def category_performance_from_days(daily: DataFrame) -> DataFrame:
    """Category performance summed from per-day category figures."""
    return (
        daily.groupBy("category")
        .agg(F.sum("total_events").alias("total_events"), F.sum("purchases").alias("purchases"),
             money_sum("revenue").alias("revenue"))
        .withColumn("conversion_rate", rate_of_counts("purchases", "total_events"))
        .orderBy(F.col("revenue").desc(), F.col("category").asc_nulls_last())
    )


def funnel_from_sessions(sessions: DataFrame) -> DataFrame:
    """The derived-session funnel from stored per-session flags."""
    return sessions.agg(*[F.count_if(F.col(name)).alias(name) for name, _ in FUNNEL_STAGES])


def run_incremental_metrics(
    warehouse: Warehouse,
    lines: DataFrame,
    metrics_root: str,
    checkpoint_dir: str,
    schema: T.StructType = RAW_EVENT_SCHEMA,
) -> None:
    """Load new files (a stream of their lines) into the fact table and keep the metric tables current.

    The metric tables are built from the whole fact table on the first run
    (when ``metrics_root`` holds none yet) and refreshed batch by batch after.
    """
    spark = warehouse.spark
    if not _path_exists(spark, f"{metrics_root}/sessions"):
        rebuild_metrics(warehouse, metrics_root)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        raw = parse_json_lines(batch, schema, keep=(FILE, "landed_at"))
        _, rows = prepare_files(raw, f"{metrics_root}/file_reports", batch_id)
        staged = fresh_dir(spark, "metrics_batch")
        rows.write.parquet(staged)
        upserted = spark.read.parquet(staged)
        # Users and days the upsert can change, kept under the batch id: once the
        # fact table is rewritten, a batch that runs again could not find them.
        touched_path = f"{checkpoint_dir}/touched/{batch_id}"
        if not _path_exists(spark, f"{touched_path}/_SUCCESS"):
            replaced = warehouse.read(FACTS).alias("t").join(
                upserted.select(EVENT_KEY).distinct().alias("k"),
                F.col(f"t.{EVENT_KEY}").eqNullSafe(F.col(f"k.{EVENT_KEY}")),
                "left_semi",
            )
            where = ["user_id", "year", "month", "day"]
            replaced.select(where).unionByName(upserted.select(where)).distinct().write.mode("overwrite").parquet(touched_path)
        touched = spark.read.parquet(touched_path)
        days = [(r["year"], r["month"], r["day"]) for r in touched.select("year", "month", "day").distinct().collect()]
        load_batch(warehouse, upserted)
        refresh_metrics(warehouse, metrics_root, days, touched.select("user_id"))

    run_available(lines.writeStream.foreachBatch(each_batch), checkpoint_dir)


def read_metrics(spark: SparkSession, metrics_root: str) -> dict[str, DataFrame]:
    """The current metric tables: derived sessions, funnel and category performance."""
    sessions = spark.read.parquet(f"{metrics_root}/sessions").filter("reconstructed_session_id is not null")
    daily = spark.read.parquet(f"{metrics_root}/category_daily").filter("total_events > 0")
    return {
        "session_summary": sessions.drop(*[n for n, _ in FUNNEL_STAGES], "user_bucket").withColumnRenamed(
            "reconstructed_session_id", "session_id"
        ),
        "funnel": funnel_from_sessions(sessions),
        "category_performance": category_performance_from_days(daily),
    }


