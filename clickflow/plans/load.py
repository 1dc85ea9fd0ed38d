"""Loading clean batches into a keyed fact table.

The upsert is delete-then-insert by key: every target row whose key equals a
batch key (null equals null) is removed and every batch row is added.
Replaying a batch therefore changes nothing, and target rows whose key is not
in the batch stay as they are, repeated keys included.

:func:`upsert` states the merged rows and :func:`affected_partitions` the day
partitions that change. :mod:`clickflow.plans.warehouse` applies both to stored
tables; :func:`jdbc_staged_load` does the same inside a database.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickflow.model import EVENT_KEY, PARTITION_COLUMNS


def _key_match(left: str, right: str, keys: Sequence[str]) -> Column:
    return reduce(lambda a, b: a & b, [F.col(f"{left}.{k}").eqNullSafe(F.col(f"{right}.{k}")) for k in keys])


def shape_like(batch: DataFrame, schema: T.StructType) -> DataFrame:
    """The batch with the schema's columns, by name and in order, cast to their types."""
    return batch.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def upsert(target: DataFrame, batch: DataFrame, keys: Sequence[str] = (EVENT_KEY,)) -> DataFrame:
    """Target rows whose key is not in the batch, plus every batch row (aligned by name)."""
    batch_keys = batch.select(*keys)
    kept = target.alias("t").join(batch_keys.alias("b"), _key_match("t", "b", keys), "left_anti")
    return kept.unionByName(shape_like(batch, target.schema))


def affected_partitions(
    target: DataFrame,
    batch: DataFrame,
    keys: Sequence[str] = (EVENT_KEY,),
    parts: Sequence[str] = PARTITION_COLUMNS,
) -> DataFrame:
    """Partitions holding a batch row or a target row the upsert replaces.

    Columns: the partition columns, ``batch_rows``, ``replaced_rows``,
    ``kept_rows`` and ``emptied`` (no batch rows and no kept rows).
    """
    parts = list(parts)
    # Only target rows whose key is in the batch travel through the join; the
    # rows a day keeps are its total (a partially aggregated count) minus them.
    batch_keys = batch.select(*keys)
    replaced = (
        target.alias("t")
        .join(batch_keys.alias("b"), _key_match("t", "b", keys), "left_semi")
        .groupBy(*parts)
        .agg(F.count(F.lit(1)).alias("replaced_rows"))
    )
    totals = target.groupBy(*parts).agg(F.count(F.lit(1)).alias("__total"))
    hit = F.coalesce(F.col("replaced_rows"), F.lit(0))
    old = totals.join(replaced, on=parts, how="left").select(
        *parts, hit.alias("replaced_rows"), (F.col("__total") - hit).alias("kept_rows")
    )
    new = batch.groupBy(*parts).agg(F.count(F.lit(1)).alias("batch_rows"))
    j = new.join(old, on=parts, how="full")
    counts = {c: F.coalesce(F.col(c), F.lit(0)).cast("long") for c in ("batch_rows", "replaced_rows", "kept_rows")}
    return (
        j.select(*parts, *[v.alias(k) for k, v in counts.items()])
        .filter((F.col("batch_rows") > 0) | (F.col("replaced_rows") > 0))
        .withColumn("emptied", (F.col("batch_rows") == 0) & (F.col("kept_rows") == 0))
    )


def _path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def remove_own_dir(spark: SparkSession, path: str) -> None:
    """Delete a folder this job created earlier in the same run (staging, scratch)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)


def write_partitioned(df: DataFrame, path: str, parts: Sequence[str] = PARTITION_COLUMNS) -> None:
    """Write ``df`` as Parquet partitioned by ``parts``, replacing what the path holds.

    Rows are rebalanced on the partition columns first: each task writes
    files of few partitions, and adaptive execution splits a large partition
    over several tasks instead of sending a whole day to one.
    """
    df.hint("rebalance", *parts).write.mode("overwrite").partitionBy(*parts).parquet(path, compression="zstd")


def jdbc_staged_load(
    spark: SparkSession,
    batch: DataFrame,
    url: str,
    target_table: str,
    keys: Sequence[str] = (EVENT_KEY,),
    properties: dict | None = None,
    staging_table: str | None = None,
    column_types: str | None = None,
) -> None:
    """Upsert a batch into a JDBC table through a staging table in the same database.

    Executors write the staging table in parallel; then one transaction on the
    driver deletes target rows whose key matches a staging key (null equals
    null), inserts every staging row and drops staging. A failure before
    commit rolls back, leaving the target unchanged.
    """
    props = dict(properties or {})
    staging = staging_table or f"{target_table}_staging_{uuid.uuid4().hex[:12]}"
    writer = batch.write.mode("overwrite")
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    writer.jdbc(url, staging, properties=props)
    cols = ", ".join(batch.columns)
    match = " AND ".join(
        f"(s.{k} = {target_table}.{k} OR (s.{k} IS NULL AND {target_table}.{k} IS NULL))" for k in keys
    )
    statements = [
        f"DELETE FROM {target_table} WHERE EXISTS (SELECT 1 FROM {staging} s WHERE {match})",
        f"INSERT INTO {target_table} ({cols}) SELECT {cols} FROM {staging}",
        f"DROP TABLE {staging}",
    ]
    jvm = spark.sparkContext._jvm
    jprops = jvm.java.util.Properties()
    for k, v in props.items():
        jprops.setProperty(k, str(v))
    conn = jvm.java.sql.DriverManager.getConnection(url, jprops)
    try:
        conn.setAutoCommit(False)
        stmt = conn.createStatement()
        try:
            for sql in statements:
                stmt.executeUpdate(sql)
            conn.commit()
        except Exception:
            conn.rollback()
            raise
        finally:
            stmt.close()
    finally:
        conn.close()
