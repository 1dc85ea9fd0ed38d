"""Publishing tables and reports, each read back so callers can check what landed."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickflow.model import PARTITION_COLUMNS
from clickflow.plans.load import write_partitioned


def write_fact_table(df: DataFrame, path: str, parts: Sequence[str] = PARTITION_COLUMNS) -> DataFrame:
    """Replace the content at ``path`` with ``df`` partitioned by year/month/day; return it read back.

    Partition columns keep their values in the read-back (as int), and the
    column order of ``df`` is restored.
    """
    write_partitioned(df, path, parts)
    back = df.sparkSession.read.parquet(path)
    return back.select(*[F.col(f.name).cast(f.dataType) for f in df.schema.fields])


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Replace the unpartitioned Parquet table at ``path``; return it read back."""
    df.write.mode("overwrite").parquet(path, compression="zstd")
    return df.sparkSession.read.parquet(path)


def write_metric_tables(tables: Mapping[str, DataFrame], root: str) -> DataFrame:
    """Write each named table under ``root/<name>`` and return (table_name, rows) read back."""
    spark = None
    counts = []
    for name, df in tables.items():
        spark = df.sparkSession
        counts.append((name, write_table(df, f"{root.rstrip('/')}/{name}").count()))
    return spark.createDataFrame(counts, "table_name string, rows bigint")


def write_json_report(report: DataFrame, path: str) -> DataFrame:
    """Write a one-row report as one JSON object, null fields kept; return it read back."""
    report.coalesce(1).write.mode("overwrite").option("ignoreNullFields", "false").json(path)
    return report.sparkSession.read.schema(report.schema).json(path)


def json_number(value: F.Column) -> F.Column:
    """A double as compact JSON number text in plain decimal form (0.0008, not 8.0E-4).

    Trailing zeros are dropped but one decimal digit is kept (1.0, 0.0), as
    canonical JSON writers print floats; null gives null.
    """
    text = F.regexp_replace(value.cast("decimal(38,10)").cast("string"), r"0+$", "")
    return F.when(value.isNull(), F.lit("null")).otherwise(
        F.when(text.endswith("."), F.concat(text, F.lit("0"))).otherwise(text)
    )


def _json_text(c: F.Column, dtype: T.DataType) -> F.Column:
    """Compact JSON text of one report value, map keys sorted."""
    if isinstance(dtype, T.DoubleType):
        return json_number(c)
    if isinstance(dtype, T.MapType) and isinstance(dtype.valueType, T.DoubleType):
        # Keys are column names, which need no escaping inside the quotes.
        pairs = F.transform(
            F.array_sort(F.map_entries(c)),
            lambda e: F.concat(F.lit('"'), e["key"], F.lit('":'), json_number(e["value"])),
        )
        return F.when(c.isNull(), F.lit("null")).otherwise(F.concat(F.lit("{"), F.array_join(pairs, ","), F.lit("}")))
    if isinstance(dtype, T.MapType):
        c = F.map_from_entries(F.array_sort(F.map_entries(c)))
    # to_json of {"v": value} is '{"v":<value>}'; keep the value part.
    j = F.to_json(F.struct(c.alias("v")))
    return F.when(c.isNull(), F.lit("null")).otherwise(j.substr(F.lit(6), F.length(j) - F.lit(6)))


def report_fields(report: DataFrame, report_name: str, skip: Sequence[str] = ("run_timestamp",)) -> DataFrame:
    """One row per top-level field: (report_name, field, value_json), compact JSON with sorted keys.

    The report is a single row, so its fields are unpivoted on the executors.
    Numbers are written in plain decimal form and map keys are sorted, for a
    canonical text.
    """
    items = []
    for f in report.schema.fields:
        if f.name in skip:
            continue
        items.append(F.struct(F.lit(f.name).alias("field"), _json_text(F.col(f.name), f.dataType).alias("j")))
    exploded = report.select(F.explode(F.array(*items)).alias("x"))
    return exploded.select(F.lit(report_name).alias("report_name"), F.col("x.field").alias("field"), F.col("x.j").alias("value_json"))


def register_table(
    spark: SparkSession,
    name: str,
    path: str,
    partitioned: bool = True,
) -> DataFrame:
    """Register the Parquet files at ``path`` as table ``name`` and discover its partitions.

    The schema is taken from the files (merging added columns as nullable). An
    existing entry of that name is replaced; dropping an external table never
    touches its files; a managed table of that name is left alone and an
    error is raised, since dropping it would delete its data. Returns the
    table read by name.
    """
    if spark.catalog.tableExists(name):
        kind = spark.catalog.getTable(name).tableType
        if kind != "EXTERNAL":
            raise ValueError(f"table {name} exists as a {kind.lower()} table; not replacing it")
        spark.sql(f"DROP TABLE {name}")
    spark.catalog.createTable(name, path=path, source="parquet", mergeSchema="true")
    if partitioned:
        spark.catalog.recoverPartitions(name)
    spark.catalog.refreshTable(name)
    return spark.table(name)
