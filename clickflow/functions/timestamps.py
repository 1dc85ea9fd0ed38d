"""Strict ISO-8601 parsing and UTC calendar parts, independent of the session zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted event time text: date, 'T' or one space, time, optional fraction of
# up to six digits, optional 'Z' or +HH:MM / -HH:MM offset. Nothing else.
ISO_DATETIME_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?\z"

MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_iso_timestamp(text: Column | str) -> Column:
    """Parse ISO-8601 text to a timestamp; anything malformed gives null.

    Text without a zone is read as UTC (a 'Z' is appended before the cast), so
    the result does not depend on ``spark.sql.session.timeZone``. Impossible
    dates such as June 31 fail the cast and give null; the job never fails.
    """
    t = _col(text)
    # Once the pattern matched, a zone is present exactly when the text ends in
    # 'Z' or its sixth character from the end is the offset sign.
    has_zone = t.endswith("Z") | F.substring(t, -6, 1).isin("+", "-")
    zoned = F.when(has_zone, t).otherwise(F.concat(t, F.lit("Z")))
    return F.when(t.rlike(ISO_DATETIME_PATTERN), zoned.try_cast("timestamp"))


def _floor_div(a: Column, b: int) -> Column:
    # Exact integer floor division: (a - pmod(a, b)) is a multiple of b.
    return ((a - F.pmod(a, F.lit(b))) / F.lit(b)).cast("long")


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(_floor_div(F.unix_micros(_col(ts)), MICROS_PER_DAY).cast("int"))


def whole_seconds(ts: Column | str) -> Column:
    """Epoch seconds of a timestamp with the fraction dropped (floored)."""
    return _floor_div(F.unix_micros(_col(ts)), 1_000_000)
