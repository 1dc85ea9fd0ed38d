"""Streaming deduplication: the first arrival of every event_id, kept across restarts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickflow.plans.load import _path_exists
from clickflow.streaming.common import event_file_stream, first_arrivals, run_arrivals, write_batch_partitions


def run_stream_dedup(
    spark: SparkSession,
    source_dir: str,
    sink_dir: str,
    checkpoint_dir: str,
    schema: T.StructType,
) -> DataFrame:
    """Deduplicate the event files under ``source_dir`` into Parquet at ``sink_dir``.

    Each micro-batch writes a partition of its own, named by the batch id. One
    that runs again after a stop replaces it, so every event is there exactly
    once. Returns the sink read back.
    """

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch_partitions(batch.withColumn("batch_id", F.lit(batch_id).cast("long")), sink_dir, ["batch_id"])

    run_arrivals(first_arrivals(event_file_stream(spark, source_dir, schema)), each_batch, checkpoint_dir)
    return spark.read.schema(schema).parquet(sink_dir).select(*schema.names) if _path_exists(spark, sink_dir) else spark.createDataFrame([], schema)
