"""Sessions: gap-based reconstruction, per-session summaries and the funnel.

Reconstruction (:func:`sessionize`) starts a session at a user's first event
and at every event more than ``gap_seconds`` after the user's previous one,
comparing whole epoch seconds (so exactly 30:00 stays in the session and tied
times share one). Labels are ``<user_id>_<n>`` with ``n`` from 1.

A single window over each user would sort all of a user's events in one task;
one guest id can hold a large share of all rows. The scan is therefore split
in two levels, like a parallel prefix sum:

1. events are windowed per (user, time slice), finding the session breaks
   inside each slice;
2. one summary row per (user, slice) (first and last second, inner breaks) is
   windowed per user to find whether the slice starts a session and how many
   sessions came before it;
3. the two are joined back on (user, slice).

The slice length only changes how the work is spread, never the labels; it
may be shorter than the gap, in which case a session simply spans several
slices. Short slices cap the events of one (user, slice) window; the
per-user window then runs over at most one summary row per slice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickflow.functions.measures import money_sum
from clickflow.functions.timestamps import utc_date, whole_seconds
from clickflow.model import FUNNEL_STAGES, PURCHASE, SESSION_GAP_SECONDS

DEFAULT_SLICE_SECONDS = 900


def sessionize(
    df: DataFrame,
    gap_seconds: int = SESSION_GAP_SECONDS,
    user: str = "user_id",
    ts: str = "event_timestamp",
    out: str = "reconstructed_session_id",
    slice_seconds: int = DEFAULT_SLICE_SECONDS,
) -> DataFrame:
    """Label each event with its gap-based session, ``<user>_<n>``; rows are unchanged."""
    if slice_seconds <= 0:
        raise ValueError("slice_seconds must be positive")
    cols = df.columns
    sec = whole_seconds(F.col(ts))
    e = df.withColumn("__sec", sec).withColumn("__slice", F.floor(F.col("__sec") / F.lit(slice_seconds)))

    local = Window.partitionBy(user, "__slice").orderBy("__sec")
    prev = F.lag("__sec").over(local)
    e = e.withColumn("__break", F.when(prev.isNotNull() & (F.col("__sec") - prev > gap_seconds), 1).otherwise(0))
    e = e.withColumn("__inner", F.sum("__break").over(local.rowsBetween(Window.unboundedPreceding, Window.currentRow)))

    slices = e.groupBy(user, "__slice").agg(
        F.min("__sec").alias("__first"), F.max("__sec").alias("__last"), F.sum("__break").alias("__breaks")
    )
    by_user = Window.partitionBy(user).orderBy("__slice")
    prev_last = F.lag("__last").over(by_user)
    slices = slices.withColumn(
        "__starts", F.when(prev_last.isNull() | (F.col("__first") - prev_last > gap_seconds), 1).otherwise(0)
    )
    slices = slices.withColumn(
        "__before",
        F.coalesce(
            F.sum(F.col("__starts") + F.col("__breaks")).over(
                by_user.rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    ).select(user, "__slice", "__starts", "__before")

    labelled = e.join(slices, on=[user, "__slice"], how="inner")
    n = F.col("__before") + F.col("__starts") + F.col("__inner")
    return labelled.select(*cols, F.concat_ws("_", F.col(user), n.cast("string")).alias(out))


def sessionize_single_window(
    df: DataFrame,
    gap_seconds: int = SESSION_GAP_SECONDS,
    user: str = "user_id",
    ts: str = "event_timestamp",
    out: str = "reconstructed_session_id",
) -> DataFrame:
    """The same labels from one window per user; simple, but a hot user lands in one task."""
    cols = df.columns
    w = Window.partitionBy(user).orderBy("__sec")
    e = df.withColumn("__sec", whole_seconds(F.col(ts)))
    prev = F.lag("__sec").over(w)
    e = e.withColumn("__new", F.when(prev.isNull() | (F.col("__sec") - prev > gap_seconds), 1).otherwise(0))
    n = F.sum("__new").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return e.select(*cols, F.concat_ws("_", F.col(user), n.cast("string")).alias(out))


def session_summary(
    df: DataFrame,
    session_col: str = "session_id",
    user: str = "user_id",
    ts: str = "event_timestamp",
) -> DataFrame:
    """One row per (session, user): bounds of the whole session, counts, revenue, conversion.

    A session shared by two users gives two rows with the same bounds; null
    session ids form one session. Rows are aggregated per pair first; the
    session bounds are a second, partially combined aggregate joined back on
    a null-safe key, so a hot session (the null id) is never gathered into
    one window task and adaptive execution can split it in the join.
    """
    is_purchase = F.col("event_type") == PURCHASE
    pairs = df.groupBy(session_col, user).agg(
        F.min(ts).alias("__start"),
        F.max(ts).alias("__end"),
        F.count(F.lit(1)).alias("event_count"),
        F.count_if(is_purchase).alias("purchase_count"),
        money_sum("price", when=is_purchase).alias("session_revenue"),
    )
    bounds = pairs.groupBy(session_col).agg(F.min("__start").alias("__s"), F.max("__end").alias("__e"))
    joined = pairs.alias("p").join(
        bounds.alias("b"), F.col(f"p.{session_col}").eqNullSafe(F.col(f"b.{session_col}")), "inner"
    )
    start = F.col("b.__s")
    end = F.col("b.__e")
    return joined.select(
        F.col(f"p.{session_col}").alias(session_col),
        F.col(f"p.{user}").alias(user),
        start.alias("session_start"),
        end.alias("session_end"),
        F.col("p.event_count").alias("event_count"),
        F.col("p.purchase_count").alias("purchase_count"),
        F.col("p.session_revenue").alias("session_revenue"),
        (whole_seconds(end) - whole_seconds(start)).alias("session_duration_sec"),
        (F.col("p.purchase_count") > 0).alias("converted"),
    )


def session_flags(
    df: DataFrame,
    session_col: str | Sequence[str] = "session_id",
    stages: Sequence[tuple[str, str]] = FUNNEL_STAGES,
    extra: Sequence = (),
) -> DataFrame:
    """One row per session (or per grouping columns) with a boolean per funnel stage."""
    keys = [session_col] if isinstance(session_col, str) else list(session_col)
    flags = [F.bool_or(F.col("event_type") == F.lit(t)).alias(name) for name, t in stages]
    return df.groupBy(*keys).agg(*flags, *extra)


def funnel(
    df: DataFrame,
    session_col: str = "session_id",
    stages: Sequence[tuple[str, str]] = FUNNEL_STAGES,
) -> DataFrame:
    """Sessions that reached each stage, counted independently; zeros on empty input."""
    flags = session_flags(df, session_col, stages)
    return flags.agg(*[F.count_if(F.col(name)).alias(name) for name, _ in stages])


#: Where the buckets of session lengths begin, in seconds and in events.
DURATION_STARTS = (0, 60, 300, 900, 1800, 3600)
EVENT_STARTS = (1, 2, 5, 10, 20)


def _bucket(value: str, starts: Sequence[int]) -> Column:
    """The greatest start that the value reaches."""
    reached = F.filter(F.array(*[F.lit(s).cast("long") for s in starts]), lambda s: s <= F.col(value))
    return F.array_max(reached)


def session_length_distribution(
    summary: DataFrame, duration_starts: Sequence[int] = DURATION_STARTS, event_starts: Sequence[int] = EVENT_STARTS
) -> DataFrame:
    """Per UTC day of the session's start: how many sessions fall in each pair of buckets.

    ``summary`` has one row per session (see :func:`session_summary`). A bucket
    runs from its start up to the next one; the last has no end. Columns:
    session_date, duration_from_sec, events_from, sessions.
    """
    if min(duration_starts) > 0 or min(event_starts) > 1:
        raise ValueError("the first buckets must begin at 0 seconds and at 1 event, or some sessions are in none")
    return summary.groupBy(
        utc_date(F.col("session_start")).alias("session_date"),
        _bucket("session_duration_sec", duration_starts).alias("duration_from_sec"),
        _bucket("event_count", event_starts).alias("events_from"),
    ).agg(F.count(F.lit(1)).alias("sessions"))
