"""Shared pieces of the streaming jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickflow.model import EVENT_KEY
from clickflow.operators.cleaning import is_valid_event
from clickflow.functions.timestamps import parse_iso_timestamp

_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def event_file_stream(
    spark: SparkSession,
    source_dir: str,
    schema: T.StructType,
    max_bytes_per_trigger: int = 1 << 30,
) -> DataFrame:
    """Parquet event files under ``source_dir`` as a stream, oldest file first, many small files at a time."""
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", max_bytes_per_trigger)
        .option("recursiveFileLookup", "true")
        .parquet(source_dir)
    )


def first_arrivals(stream: DataFrame, landed: str = "landed_at") -> DataFrame:
    """The first arrival of each non-null event_id, given out by the trigger that brings it (update mode).

    Of the copies that one trigger brings, the earliest landed is the first; remaining
    ties go to the greatest row, as in cleaning. There is no watermark: every key ever seen stays in the
    state, so no late row is discarded and no later copy given out again.
    """
    cols = stream.columns
    rest = [c for c in cols if c not in (EVENT_KEY, landed)]
    # All rows of a trigger have the same current time, also when it runs again after a stop.
    timed = stream.filter(F.col(EVENT_KEY).isNotNull()).withColumn("__at", F.current_timestamp())
    seen = timed.groupBy(EVENT_KEY).agg(
        F.max(F.struct((-F.unix_micros(landed)).alias("__early"), landed, *rest)).alias("__first"), F.min("__at").alias("__since"), F.max("__at").alias("__now")
    )
    return seen.filter("__since = __now").select(EVENT_KEY, "__first.*").select(*cols)


def first_valid_arrivals(stream: DataFrame) -> DataFrame:
    """Valid events (as cleaning's row filter), the first arrival of each non-null event_id."""
    ts = parse_iso_timestamp(F.col("event_timestamp"))
    needed = stream.select(EVENT_KEY, "landed_at", "user_id", "event_type", "price", ts.alias("event_timestamp"))
    return first_arrivals(needed.filter(is_valid_event()))


def write_batch_partitions(df: DataFrame, path: str, parts: list[str]) -> None:
    """Write rows so that replaying the same micro-batch replaces, never doubles, its files."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*parts)
        .parquet(path)
    )


def run_available(query_builder, checkpoint_dir: str) -> None:
    """Start a stream on everything available now, wait for it, and stop."""
    q = query_builder.option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start()
    q.awaitTermination()


def run_arrivals(arrivals: DataFrame, each_batch: Callable[[DataFrame, int], None], checkpoint_dir: str) -> None:
    """Hand the new :func:`first_arrivals` to ``each_batch``, trigger by trigger.

    Their state is kept in RocksDB, on disk, as it grows with the number of events.
    """
    conf = arrivals.sparkSession.conf
    before = conf.get(_STATE_STORE, None)
    conf.set(_STATE_STORE, _ROCKSDB)
    try:
        run_available(arrivals.writeStream.outputMode("update").foreachBatch(each_batch), checkpoint_dir)
    finally:
        conf.set(_STATE_STORE, before) if before else conf.unset(_STATE_STORE)
