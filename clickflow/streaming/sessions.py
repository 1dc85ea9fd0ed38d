"""Per-user inactivity sessions kept current over an event stream, late events included.

The stream only ever adds events, so an existing session can only grow or
merge with its neighbours; it never splits. Each micro-batch therefore writes
the sessions of its own events, as intervals ``[session_start, session_end]``
with an event count, to a partition named by the batch id. Readers merge the
intervals of all batches by the gap rule: a new session begins where an interval
starts more than ``gap_seconds`` after the latest end seen before it (intervals
that overlap always merge).

The work per batch is its new events only, and the result does not depend on
arrival order. A batch that runs again after a stop replaces its own partition
and touches no other, so no session is lost or counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickflow.functions.timestamps import whole_seconds
from clickflow.model import SESSION_GAP_SECONDS
from clickflow.plans.load import _path_exists
from clickflow.streaming.common import event_file_stream, first_valid_arrivals, run_arrivals, write_batch_partitions

SESSION_COLUMNS = ("user_id", "session_start", "session_end", "events")


def merge_intervals(blocks: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Merge per-user intervals (user_id, session_start, session_end, events) by the gap rule."""
    start = whole_seconds(F.col("session_start"))
    w = Window.partitionBy("user_id").orderBy(start, whole_seconds(F.col("session_end")))
    before = F.max(whole_seconds(F.col("session_end"))).over(w.rowsBetween(Window.unboundedPreceding, -1))
    marked = blocks.withColumn("__new", F.when(before.isNull() | (start - before > gap_seconds), 1).otherwise(0))
    numbered = marked.withColumn("__sid", F.sum("__new").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return numbered.groupBy("user_id", "__sid").agg(
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("events").alias("events"),
    ).drop("__sid")


def sessions_from_events(events: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Gap sessions of a batch of events (user_id, event_timestamp), times in whole seconds."""
    points = events.select(
        "user_id",
        F.col("event_timestamp").alias("session_start"),
        F.col("event_timestamp").alias("session_end"),
        F.lit(1).cast("long").alias("events"),
    )
    return merge_intervals(points, gap_seconds)


def apply_session_batch(
    events: DataFrame, sessions_path: str, batch_id: int, gap_seconds: int = SESSION_GAP_SECONDS
) -> None:
    """Write the sessions of one batch of new events, in place of what an earlier try left."""
    own = sessions_from_events(events, gap_seconds).withColumn("batch_id", F.lit(batch_id).cast("long"))
    write_batch_partitions(own, sessions_path, ["batch_id"])


def read_sessions(spark: SparkSession, sessions_path: str, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """The current sessions, merged from the intervals of all batches."""
    schema = "user_id string, session_start timestamp, session_end timestamp, events long, batch_id long"
    exists = _path_exists(spark, sessions_path)
    own = spark.read.schema(schema).parquet(sessions_path) if exists else spark.createDataFrame([], schema)
    return merge_intervals(own, gap_seconds).select(*SESSION_COLUMNS)


def run_stream_sessions(
    spark: SparkSession,
    source_dir: str,
    state_dir: str,
    checkpoint_dir: str,
    schema: T.StructType,
    gap_seconds: int = SESSION_GAP_SECONDS,
) -> DataFrame:
    """Take in the new event files under ``source_dir`` and return the current sessions."""
    sessions_path = f"{state_dir}/sessions"
    whole = F.timestamp_seconds(F.unix_seconds(F.col("event_timestamp")))
    arrivals = first_valid_arrivals(event_file_stream(spark, source_dir, schema)).select(
        "user_id", whole.alias("event_timestamp")
    )

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        apply_session_batch(batch, sessions_path, batch_id, gap_seconds)

    run_arrivals(arrivals, each_batch, checkpoint_dir)
    return read_sessions(spark, sessions_path, gap_seconds)
