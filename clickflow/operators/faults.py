"""Deterministic fault injection: raw-looking test input from a clean event table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.functions.timestamps import utc_date, whole_seconds
from clickflow.model import EVENT_KEY, RAW_FIELDS

# Fault kinds and their shares of the dirty rate d, in the order they are drawn.
FAULT_SHARES = (("null_user", 0.3), ("bad_timestamp", 0.3), ("null_price", 0.2), ("duplicate", 0.2))
BAD_TIMESTAMP_TEXT = "not-a-timestamp"
_BUCKETS = 1_000_000


def utc_text(ts) -> F.Column:
    """A timestamp as UTC text ``yyyy-MM-ddTHH:mm:ss``, whatever the session zone."""
    t = F.col(ts) if isinstance(ts, str) else ts
    sec = F.pmod(whole_seconds(t), F.lit(86400))
    return F.format_string(
        "%sT%02d:%02d:%02d",
        F.date_format(utc_date(t), "yyyy-MM-dd"),
        (sec / 3600).cast("int"),
        ((sec % 3600) / 60).cast("int"),
        (sec % 60).cast("int"),
    )


def as_raw_rows(facts: DataFrame) -> DataFrame:
    """Fact rows back in the declared raw shape, the time as UTC text."""
    return facts.select(*[utc_text("event_timestamp").alias(c) if c == "event_timestamp" else F.col(c) for c in RAW_FIELDS])


def inject_faults(raw: DataFrame, dirty_rate: float = 0.05, seed: int = 42) -> DataFrame:
    """Corrupt a share ``dirty_rate`` of rows, at most one fault per row.

    A row's draw is ``xxhash64(event_id, seed)`` bucketed to [0, 1), so which
    rows get a fault depends only on the key and the seed. Faults: null user
    (0.3 d), bad timestamp (0.3 d), null price (0.2 d) or an extra copy of the
    row (0.2 d); the extra copy carries ``fault = 'duplicate'``.
    """
    u = F.pmod(F.xxhash64(F.col(EVENT_KEY), F.lit(seed)), F.lit(_BUCKETS)) / F.lit(float(_BUCKETS))
    fault = None
    edge = 0.0
    for name, share in FAULT_SHARES:
        edge += share * dirty_rate
        fault = (F.when(u < F.lit(edge), name) if fault is None else fault.when(u < F.lit(edge), name))
    marked = raw.select(*RAW_FIELDS, fault.alias("__fault"))
    f = F.col("__fault")
    out = marked.select(
        *[
            F.when(f == "null_user", F.lit(None).cast("string")).otherwise(F.col(c)).alias(c)
            if c == "user_id"
            else F.when(f == "bad_timestamp", F.lit(BAD_TIMESTAMP_TEXT)).otherwise(F.col(c)).alias(c)
            if c == "event_timestamp"
            else F.when(f == "null_price", F.lit(None).cast("double")).otherwise(F.col(c)).alias(c)
            if c == "price"
            else F.col(c)
            for c in RAW_FIELDS
        ],
        f,
        F.explode(F.sequence(F.lit(1), F.when(f == "duplicate", 2).otherwise(1))).alias("__copy"),
    )
    label = F.when(f == "duplicate", F.when(F.col("__copy") == 2, f)).otherwise(f)
    return out.select(*RAW_FIELDS, label.alias("fault"))
