"""Reading named Parquet tables and the declared field list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickflow.model import RAW_EVENT_SCHEMA

_FIELD_TYPES = {"string": T.StringType(), "double": T.DoubleType()}


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored as ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def declared_schema(declared_fields: DataFrame | None) -> T.StructType:
    """The raw event schema described by a declared-fields table.

    The table has one row per field (``position``, ``field_name``,
    ``field_type``, ``nullable``) and at most a few dozen rows, so it is
    collected to build the reader schema. With no table, the built-in
    declared schema is used.
    """
    if declared_fields is None:
        return RAW_EVENT_SCHEMA
    rows = (
        declared_fields.select("position", "field_name", "field_type", "nullable")
        .orderBy(F.col("position"))
        .collect()
    )
    fields = []
    for r in rows:
        if r["field_type"] not in _FIELD_TYPES:
            raise ValueError(f"unsupported declared type {r['field_type']!r} for {r['field_name']!r}")
        fields.append(T.StructField(r["field_name"], _FIELD_TYPES[r["field_type"]], bool(r["nullable"])))
    return T.StructType(fields)
