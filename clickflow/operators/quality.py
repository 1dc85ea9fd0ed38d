"""Data-quality figures of a raw batch against its clean result, and the publishing gate.

All figures are lazy one-row (or one-row-per-group) DataFrames. Rates are
fractions rounded half up to 4 decimals and are 0.0 on empty input. Raw and
clean figures each come from a single aggregate, so a report scans each side
once.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickflow.functions.measures import rate_of_counts
from clickflow.functions.timestamps import parse_iso_timestamp, utc_date
from clickflow.model import (
    CLEAN_NULL_CHECK_COLUMNS,
    EVENT_KEY,
    MAX_DROPPED_SHARE,
    RAW_NULL_CHECK_COLUMNS,
    VALID_EVENT_TYPES,
)
from clickflow.operators.cleaning import is_valid_event


def _invalid_type(allowed: Sequence[str]) -> Column:
    t = F.col("event_type")
    return t.isNotNull() & ~t.isin(list(allowed))


def null_rates(df: DataFrame, columns: Sequence[str] = RAW_NULL_CHECK_COLUMNS) -> DataFrame:
    """One row per named column: ``column_name``, ``null_rate``. Empty text and NaN are not null."""
    counts = df.agg(
        F.count(F.lit(1)).alias("__rows"), *[F.count_if(F.col(c).isNull()).alias(f"__n{i}") for i, c in enumerate(columns)]
    )
    pairs = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.col(f"__n{i}").alias("n")) for i, c in enumerate(columns)]
    )
    return counts.select(F.col("__rows"), F.explode(pairs).alias("p")).select(
        F.col("p.column_name").alias("column_name"), rate_of_counts("p.n", "__rows").alias("null_rate")
    )


def duplicate_rate(df: DataFrame, key: str = EVENT_KEY) -> DataFrame:
    """One row: rows, distinct keys (null is one value) and (rows - distinct) / rows."""
    return (
        df.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(F.struct(key)).alias("distinct_keys"))
        .withColumn("duplicate_rate", rate_of_counts(F.col("rows") - F.col("distinct_keys"), "rows"))
    )


def invalid_type_rate(df: DataFrame, allowed: Sequence[str] = VALID_EVENT_TYPES) -> DataFrame:
    """One row: rows, rows whose type is present but not allowed, and their share."""
    return (
        df.agg(F.count(F.lit(1)).alias("rows"), F.count_if(_invalid_type(allowed)).alias("invalid_rows"))
        .withColumn("invalid_event_type_rate", rate_of_counts("invalid_rows", "rows"))
    )


def schema_drift(observed: DataFrame, expected: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Missing and unexpected names, sorted by code point, and a drift flag.

    ``observed`` has a ``key`` column (one row per observed name, per ``by``
    group); ``expected`` has ``field_name``. Names are compared exactly;
    order and types are ignored. Name lists are small, so the expected list is
    attached to every group as a one-row broadcast.
    """
    exp = expected.agg(F.array_sort(F.collect_set("field_name")).alias("__expected"))
    obs = observed.groupBy(*by).agg(F.array_sort(F.collect_set("key")).alias("__observed"))
    joined = obs.crossJoin(F.broadcast(exp))
    missing = F.array_sort(F.array_except("__expected", "__observed"))
    unexpected = F.array_sort(F.array_except("__observed", "__expected"))
    return joined.select(
        *by,
        missing.alias("missing_columns"),
        unexpected.alias("unexpected_columns"),
        ((F.size(missing) > 0) | (F.size(unexpected) > 0)).alias("drift_detected"),
    )


def column_names(spark, names: Sequence[str], column: str = "key") -> DataFrame:
    """A one-column frame of names (for example a frame's columns) for :func:`schema_drift`."""
    return spark.createDataFrame([(n,) for n in names], f"{column} string")


def raw_counts(copies: Column | None = None, allowed: Sequence[str] = VALID_EVENT_TYPES) -> list[Column]:
    """Sums over raw rows that the report needs; with ``copies``, over distinct rows that occur so often."""
    copies = F.lit(1) if copies is None else copies
    tests = {"__invalid": _invalid_type(allowed)} | {f"__raw_null_{c}": F.col(c).isNull() for c in RAW_NULL_CHECK_COLUMNS}
    total = F.coalesce(F.sum(copies), F.lit(0)).alias("raw_row_count")
    return [total, *[F.coalesce(F.sum(F.when(test, copies)), F.lit(0)).alias(name) for name, test in tests.items()]]


def clean_counts() -> list[Column]:
    """Counts over clean rows that the report needs."""
    nulls = [F.count_if(F.col(c).isNull()).alias(f"__clean_null_{c}") for c in CLEAN_NULL_CHECK_COLUMNS]
    return [F.count(F.lit(1)).alias("clean_row_count"), *nulls]


def _null_rate_map(prefix: str, columns: Sequence[str], total: str) -> Column:
    items = []
    for c in columns:
        items += [F.lit(c), rate_of_counts(f"{prefix}{c}", total)]
    return F.create_map(*items)


def gate(rows_dropped_pct: Column, max_clean_null_rate: Column, max_dropped: float = MAX_DROPPED_SHARE) -> Column:
    """The publishing verdict: at most ``max_dropped`` dropped and no clean nulls."""
    return (rows_dropped_pct <= F.lit(max_dropped)) & (max_clean_null_rate == F.lit(0.0))


def quality_report(
    raw: DataFrame,
    clean: DataFrame,
    drift: DataFrame,
    allowed: Sequence[str] = VALID_EVENT_TYPES,
    run_timestamp: str | None = None,
    max_dropped: float = MAX_DROPPED_SHARE,
) -> DataFrame:
    """The one-row quality report of a batch, with its verdict in ``passed``.

    ``drift`` is a one-row :func:`schema_drift` result.
    """
    keys = F.count_distinct(F.struct(EVENT_KEY)).alias("__distinct_keys")
    return report_of_counts(raw.agg(*raw_counts(allowed=allowed), keys), clean.agg(*clean_counts()), drift, run_timestamp, max_dropped)


def report_of_counts(
    raw: DataFrame, clean: DataFrame, drift: DataFrame, run_timestamp: str | None = None, max_dropped: float = MAX_DROPPED_SHARE
) -> DataFrame:
    """The quality report from one row of raw counts, one of clean counts and one of drift.

    Raw counts are those of :func:`raw_counts` and ``__distinct_keys``. The
    parts are joined with broadcast cross joins, whose size is one row by
    construction.
    """
    stamp = run_timestamp or datetime.now(timezone.utc).isoformat()
    row = raw.crossJoin(F.broadcast(clean)).crossJoin(F.broadcast(drift.select("missing_columns", "unexpected_columns", "drift_detected")))
    dropped = F.col("raw_row_count") - F.col("clean_row_count")
    clean_rates = [rate_of_counts(f"__clean_null_{col}", "clean_row_count") for col in CLEAN_NULL_CHECK_COLUMNS]
    dropped_pct = rate_of_counts(dropped, "raw_row_count")
    return row.select(
        F.lit(stamp).alias("run_timestamp"),
        F.col("raw_row_count"),
        F.col("clean_row_count"),
        dropped.alias("rows_dropped"),
        dropped_pct.alias("rows_dropped_pct"),
        _null_rate_map("__raw_null_", RAW_NULL_CHECK_COLUMNS, "raw_row_count").alias("null_rates_raw"),
        rate_of_counts(F.col("raw_row_count") - F.col("__distinct_keys"), "raw_row_count").alias("duplicate_rate_raw"),
        rate_of_counts("__invalid", "raw_row_count").alias("invalid_event_type_rate_raw"),
        "missing_columns",
        "unexpected_columns",
        "drift_detected",
        _null_rate_map("__clean_null_", CLEAN_NULL_CHECK_COLUMNS, "clean_row_count").alias("null_rates_clean"),
        gate(dropped_pct, F.greatest(*clean_rates), max_dropped).alias("passed"),
    )


def quality_gate(report: DataFrame, max_dropped: float = MAX_DROPPED_SHARE) -> DataFrame:
    """One row: dropped share, the largest clean null rate and the verdict."""
    worst = F.array_max(F.map_values(F.col("null_rates_clean")))
    return report.select(
        "rows_dropped_pct",
        worst.alias("max_clean_null_rate"),
        gate(F.col("rows_dropped_pct"), worst, max_dropped).alias("passed"),
    )


def per_batch_quality(
    raw: DataFrame,
    batch: str = "source_file",
    allowed: Sequence[str] = VALID_EVENT_TYPES,
    max_dropped: float = MAX_DROPPED_SHARE,
) -> DataFrame:
    """Quality figures and verdict for each ``batch`` value (each file) cleaned on its own.

    A file's clean rows are its valid rows deduplicated within the file; a clean
    price stays null only when no surviving row of the file has a price, since
    price filling falls back to the file's median. So the verdict needs no
    median at all. One aggregation per (file, key) gathers the raw counts and
    the key's survivor (the same row cleaning keeps), and a small one per file
    adds them up.
    """
    ts = parse_iso_timestamp(F.col("event_timestamp"))
    valid = is_valid_event(ts=ts, allowed=allowed)
    keys = (batch, EVENT_KEY)
    order = ["landed_at"] if "landed_at" in raw.columns else []
    rest = [F.col(c) for c in raw.columns if c not in keys and c not in order] + [ts.alias("__parsed_ts")]
    survivor = F.max(F.when(valid, F.struct(*[F.col(c) for c in order], *rest))).alias("__best")
    per_key = raw.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("__rows"),
        F.count_if(F.col("user_id").isNull()).alias("__null_user"),
        F.count_if(F.col("price").isNull()).alias("__null_price"),
        F.count_if(_invalid_type(allowed)).alias("__invalid"),
        (F.min("landed_at") if order else F.lit(None).cast("timestamp")).alias("__landed"),
        survivor,
    )
    kept = F.col("__best").isNotNull()
    j = per_key.groupBy(batch).agg(
        F.sum("__rows").alias("raw_rows"),
        F.sum("__null_user").alias("__null_user"),
        F.sum("__null_price").alias("__null_price"),
        F.count(F.lit(1)).alias("__keys"),
        F.sum("__invalid").alias("__invalid"),
        F.min("__landed").alias("landed_at"),
        F.count_if(kept).alias("clean_rows"),
        F.count_if(kept & F.col("__best.price").isNull()).alias("__clean_null_price"),
        F.count_if(kept & F.col("__best.price").isNotNull()).alias("__clean_priced"),
    )
    clean_rows = F.col("clean_rows")
    dropped_pct = rate_of_counts(F.col("raw_rows") - clean_rows, "raw_rows")
    clean_null_price = F.when(F.col("__clean_priced") > 0, F.lit(0)).otherwise(F.col("__clean_null_price"))
    worst = rate_of_counts(clean_null_price, clean_rows)
    return j.select(
        F.col(batch),
        F.col("raw_rows"),
        clean_rows.alias("clean_rows"),
        dropped_pct.alias("rows_dropped_pct"),
        rate_of_counts("__null_user", "raw_rows").alias("null_rate_user_id"),
        rate_of_counts("__null_price", "raw_rows").alias("null_rate_price"),
        rate_of_counts(F.col("raw_rows") - F.col("__keys"), "raw_rows").alias("duplicate_rate"),
        rate_of_counts("__invalid", "raw_rows").alias("invalid_event_type_rate"),
        gate(dropped_pct, worst, max_dropped).alias("passed"),
        F.col("landed_at"),
    )


def quality_by_landing_day(per_file: DataFrame) -> DataFrame:
    """Per UTC landing date of each file (its earliest landing): files, rows and failed files."""
    return (
        per_file.groupBy(utc_date(F.col("landed_at")).alias("landing_date"))
        .agg(
            F.count(F.lit(1)).alias("files"),
            F.sum("raw_rows").alias("raw_rows"),
            F.sum("clean_rows").alias("clean_rows"),
            F.count_if(~F.col("passed")).alias("failed_files"),
        )
        .withColumn("rows_dropped_pct", rate_of_counts(F.col("raw_rows") - F.col("clean_rows"), "raw_rows"))
        .select("landing_date", "files", "raw_rows", "clean_rows", "rows_dropped_pct", "failed_files")
    )
