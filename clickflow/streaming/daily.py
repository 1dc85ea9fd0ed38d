"""Daily active users, events and revenue kept current as event files stream in.

Distinct users do not add up across batches, but per (day, user) totals do.
Each micro-batch writes the totals of its new events to a partition of its own,
named by the batch id, and readers add the partitions up. A batch that runs
again after a stop replaces its own partition and touches no other, so nothing
is lost or counted twice wherever the job stopped. Late rows count for their
own day and nothing is dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickflow.functions.measures import money_sum
from clickflow.functions.timestamps import utc_date
from clickflow.model import PURCHASE
from clickflow.plans.load import _path_exists
from clickflow.streaming.common import event_file_stream, first_valid_arrivals, run_arrivals, write_batch_partitions


def daily_figures(events: DataFrame) -> DataFrame:
    """Per event_date: distinct users, events and purchase revenue of non-null prices."""
    return events.groupBy("event_date").agg(
        F.count_distinct("user_id").alias("dau"),
        F.count(F.lit(1)).alias("event_count"),
        money_sum("price", when=F.col("event_type") == PURCHASE).alias("revenue"),
    )


def user_day_totals(events: DataFrame) -> DataFrame:
    """Per (event_date, user_id): events and purchase revenue, not yet rounded."""
    paid = F.when(F.col("event_type") == PURCHASE, F.col("price").try_cast("decimal(28,8)"))
    return events.groupBy("event_date", "user_id").agg(F.count(F.lit(1)).alias("events"), F.sum(paid).alias("revenue"))


def apply_daily_batch(events: DataFrame, state_dir: str, batch_id: int) -> None:
    """Write the totals of one batch of new events, in place of what an earlier try left."""
    totals = user_day_totals(events).withColumn("batch_id", F.lit(batch_id).cast("long"))
    write_batch_partitions(totals, f"{state_dir}/user_days", ["batch_id"])


def read_daily_users(spark: SparkSession, state_dir: str) -> DataFrame:
    """The current figures per event_date, added up from the totals of all batches."""
    schema = "event_date date, user_id string, events long, revenue decimal(38,8), batch_id long"
    path = f"{state_dir}/user_days"
    totals = spark.read.schema(schema).parquet(path) if _path_exists(spark, path) else spark.createDataFrame([], schema)
    return totals.groupBy("event_date").agg(
        F.count_distinct("user_id").alias("dau"),
        F.sum("events").alias("event_count"),
        money_sum("revenue").alias("revenue"),
    )


def run_stream_daily_users(
    spark: SparkSession,
    source_dir: str,
    state_dir: str,
    checkpoint_dir: str,
    schema: T.StructType,
) -> DataFrame:
    """Take in the new files under ``source_dir`` and return the current daily figures."""
    arrivals = first_valid_arrivals(event_file_stream(spark, source_dir, schema)).select(
        "user_id", "event_type", "price", utc_date(F.col("event_timestamp")).alias("event_date")
    )

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        apply_daily_batch(batch, state_dir, batch_id)

    run_arrivals(arrivals, each_batch, checkpoint_dir)
    return read_daily_users(spark, state_dir)
