"""Metric tables over clean events: daily, category, product, user and cart views.

Revenue is the exact sum of ``price`` over purchase rows (null prices add 0),
summed in whole cents. Rates are rounded half up to 4 decimals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickflow.functions.measures import money_sum, rate_of_counts
from clickflow.functions.timestamps import utc_date, whole_seconds
from clickflow.model import PURCHASE
from clickflow.operators.sessions import FUNNEL_STAGES, session_flags

def _is_purchase():
    return F.col("event_type") == PURCHASE


def _revenue():
    return money_sum("price", when=_is_purchase()).alias("revenue")


def daily_active_users(df: DataFrame, approximate: bool = False, rsd: float = 0.01) -> DataFrame:
    """Per UTC ``event_date``: distinct users, events and purchase revenue, by date.

    With ``approximate=True`` distinct users come from a HyperLogLog++ sketch
    (relative standard deviation ``rsd``), which needs one shuffle instead of two.
    """
    users = F.approx_count_distinct("user_id", rsd) if approximate else F.count_distinct("user_id")
    return (
        df.groupBy("event_date")
        .agg(users.alias("dau"), F.count(F.lit(1)).alias("event_count"), _revenue())
        .orderBy("event_date")
    )


def first_days(daily: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` earliest days of a daily table, ascending."""
    return daily.orderBy("event_date").limit(n)


def category_performance(df: DataFrame) -> DataFrame:
    """Per category (exact text, null its own group): events, purchases, revenue, conversion.

    Ordered by revenue descending, then category ascending with null last.
    """
    return (
        df.groupBy("category")
        .agg(F.count(F.lit(1)).alias("total_events"), F.count_if(_is_purchase()).alias("purchases"), _revenue())
        .withColumn("conversion_rate", rate_of_counts("purchases", "total_events"))
        .orderBy(F.col("revenue").desc(), F.col("category").asc_nulls_last())
    )


def top_categories(categories: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` categories with the highest revenue, ranked 1..n (ties by category, null last)."""
    order = [F.col("revenue").desc(), F.col("category").asc_nulls_last()]
    # Each task keeps its own top n before one merge; the ranking window then
    # spans at most n rows, so it needs no partitioning.
    top = categories.orderBy(*order).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", "category", "total_events", "purchases", "revenue", "conversion_rate").orderBy("rank")


def category_daily_trend(df: DataFrame) -> DataFrame:
    """Per (event_date, category): events, purchases and revenue."""
    return df.groupBy("event_date", "category").agg(
        F.count(F.lit(1)).alias("total_events"), F.count_if(_is_purchase()).alias("purchases"), _revenue()
    )


def product_performance(df: DataFrame) -> DataFrame:
    """Per product (null its own group): events, purchases, revenue, users, conversion.

    Ordered by revenue descending, then product_id.
    """
    return (
        df.groupBy("product_id")
        .agg(
            F.count(F.lit(1)).alias("total_events"),
            F.count_if(_is_purchase()).alias("purchases"),
            _revenue(),
            F.count_distinct("user_id").alias("users"),
        )
        .withColumn("conversion_rate", rate_of_counts("purchases", "total_events"))
        .orderBy(F.col("revenue").desc(), F.col("product_id").asc_nulls_last())
    )


def user_activity_summary(df: DataFrame) -> DataFrame:
    """Per user: sessions (null ids count as one), events, purchases, revenue, first/last seen, active days."""
    return df.groupBy("user_id").agg(
        F.count_distinct(F.struct("session_id")).alias("sessions"),
        F.count(F.lit(1)).alias("events"),
        F.count_if(_is_purchase()).alias("purchases"),
        _revenue(),
        F.min("event_timestamp").alias("first_seen"),
        F.max("event_timestamp").alias("last_seen"),
        F.count_distinct("event_date").alias("active_days"),
    )


def daily_funnel(df: DataFrame, session_col: str = "session_id") -> DataFrame:
    """Per session start day (UTC date of its first event): sessions and stage counts."""
    flags = session_flags(df, session_col, FUNNEL_STAGES, extra=[F.min("event_timestamp").alias("__start")])
    return flags.groupBy(utc_date(F.col("__start")).alias("session_date")).agg(
        F.count(F.lit(1)).alias("sessions"), *[F.count_if(F.col(name)).alias(name) for name, _ in FUNNEL_STAGES]
    )


def abandoned_cart_sessions(df: DataFrame) -> DataFrame:
    """Sessions with an add-to-cart and no purchase, with cart adds, removes and value."""
    is_add = F.col("event_type") == "add_to_cart"
    return (
        df.filter(F.col("session_id").isNotNull())
        .groupBy("session_id")
        .agg(
            F.count_if(is_add).alias("cart_adds"),
            F.count_if(F.col("event_type") == "remove_from_cart").alias("cart_removes"),
            money_sum("price", when=is_add).alias("cart_value"),
            F.max("event_timestamp").alias("last_event"),
            F.count_if(_is_purchase()).alias("__purchases"),
        )
        .filter((F.col("cart_adds") > 0) & (F.col("__purchases") == 0))
        .drop("__purchases")
    )


def late_arrivals(df: DataFrame) -> DataFrame:
    """Clean rows by landing day and by whole days between event date and landing date."""
    landing = utc_date(F.col("landed_at"))
    return df.groupBy(
        landing.alias("landing_date"), F.datediff(landing, F.col("event_date")).cast("int").alias("lag_days")
    ).agg(F.count(F.lit(1)).alias("rows"))


def shared_session_ids(df: DataFrame) -> DataFrame:
    """Supplied session ids that carry events of two or more users.

    Users are first reduced to distinct (session, user) pairs, so the user
    list collected per session is bounded by its distinct users.
    """
    pairs = (
        df.filter(F.col("session_id").isNotNull())
        .groupBy("session_id", "user_id")
        .agg(
            F.count(F.lit(1)).alias("__events"),
            F.min("event_timestamp").alias("__first"),
            F.max("event_timestamp").alias("__last"),
        )
    )
    return (
        pairs.groupBy("session_id")
        .agg(
            F.count(F.lit(1)).alias("users"),
            F.sum("__events").alias("events"),
            F.array_sort(F.collect_list("user_id")).alias("user_ids"),
            F.min("__first").alias("first_event"),
            F.max("__last").alias("last_event"),
        )
        .filter(F.col("users") >= 2)
    )


def session_reconciliation(sessionized: DataFrame) -> DataFrame:
    """Supplied sessions against derived ones: users, events, derived sessions, largest gap.

    The gap is between consecutive events of the same user inside the supplied
    session, in whole epoch seconds (0 for a single event).
    """
    rows = sessionized.filter(F.col("session_id").isNotNull())
    sec = whole_seconds(F.col("event_timestamp"))
    w = Window.partitionBy("session_id", "user_id").orderBy(sec)
    gaps = rows.select(
        "session_id", "user_id", "reconstructed_session_id", (sec - F.lag(sec).over(w)).alias("__gap")
    )
    return (
        gaps.groupBy("session_id")
        .agg(
            F.count_distinct("user_id").alias("users"),
            F.count(F.lit(1)).alias("events"),
            F.count_distinct("reconstructed_session_id").alias("derived_sessions"),
            F.coalesce(F.max("__gap"), F.lit(0)).cast("long").alias("max_gap_sec"),
        )
        .withColumn("split", F.col("derived_sessions") > 1)
    )


def retention_cohorts(df: DataFrame) -> DataFrame:
    """Users by first active day (cohort) and how many of them were active N days later.

    Events are first reduced to distinct (user, day) pairs, so each user
    contributes at most one row per active day whatever their volume.
    """
    days = df.select("user_id", "event_date").distinct()
    first = days.groupBy("user_id").agg(F.min("event_date").alias("cohort_date"))
    joined = days.join(first, on="user_id", how="inner")
    sizes = first.groupBy("cohort_date").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = joined.groupBy(
        "cohort_date", F.datediff("event_date", "cohort_date").cast("int").alias("days_since")
    ).agg(F.count(F.lit(1)).alias("active_users"))
    return active.join(sizes, on="cohort_date", how="inner").withColumn(
        "retention_rate", rate_of_counts("active_users", "cohort_size")
    )


def hourly_traffic(df: DataFrame) -> DataFrame:
    """Per UTC hour of day: events, distinct users, purchases and purchase revenue."""
    hour = (F.pmod(whole_seconds(F.col("event_timestamp")), F.lit(86400)) / 3600).cast("int")
    return df.groupBy(hour.alias("hour")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("user_id").alias("users"),
        F.count_if(_is_purchase()).alias("purchases"),
        _revenue(),
    )


def product_funnel(df: DataFrame, session_col: str = "session_id") -> DataFrame:
    """Per product: supplied sessions that viewed it, added it to cart and bought it.

    Null session ids form one session, as in the session funnel.
    """
    per_session = session_flags(df.filter(F.col("product_id").isNotNull()), (session_col, "product_id"))
    return per_session.groupBy("product_id").agg(
        *[F.count_if(F.col(name)).alias(name) for name, _ in FUNNEL_STAGES]
    )


def cart_to_purchase_latency(df: DataFrame) -> DataFrame:
    """Per supplied session and product bought after being carted: seconds from first cart to the next purchase.

    Purchases before the first add-to-cart do not count. Both sides of the join
    are aggregates or rare purchase events.
    """
    key, ts = ["session_id", "product_id"], F.col("event_timestamp")
    carted = df.filter(F.col("event_type") == "add_to_cart").groupBy(*key).agg(F.min(ts).alias("first_cart"))
    bought = df.filter(_is_purchase()).select(*key, ts.alias("bought_at"))
    return (
        carted.join(bought, key)
        .filter(F.col("bought_at") >= F.col("first_cart"))
        .groupBy(*key, "first_cart")
        .agg(F.min("bought_at").alias("first_purchase"))
        .withColumn("latency_sec", whole_seconds(F.col("first_purchase")) - whole_seconds(F.col("first_cart")))
    )
