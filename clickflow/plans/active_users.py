"""Daily, weekly and monthly active users, kept exact from load to load.

Distinct users of a week don't follow from the users of its days as numbers.
Each day's different users are therefore stored beside the facts, in the same
commit, and a load renews them only for the days that it touches. The rolling
figures come from this much smaller table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickflow.functions.measures import rate_of_counts
from clickflow.model import PARTITION_COLUMNS
from clickflow.plans.warehouse import FACTS, Warehouse

USER_DAYS = "user_days"
SPANS = {"wau": 7, "mau": 30}


def user_days(facts: DataFrame) -> DataFrame:
    """The different users of each day."""
    return facts.select("user_id", "event_date", *PARTITION_COLUMNS).distinct()


def load_with_user_days(warehouse: Warehouse, batch: DataFrame) -> None:
    """Upsert a batch into the facts and renew the users of the days that it touches, in one commit."""
    change = warehouse.begin()
    touched = change.upsert(FACTS, batch)
    if USER_DAYS in change.tables:
        change.replace_partitions(USER_DAYS, user_days(change.read_partitions(FACTS, touched)), touched)
    else:
        change.replace(USER_DAYS, user_days(change.read(FACTS)), PARTITION_COLUMNS)
    change.commit()


def rolling_active_users(days: DataFrame) -> DataFrame:
    """Per day with events: distinct users of the day, of 7 and of 30 days, and their stickiness.

    ``days`` has one row per user and day (event_date, user_id). An active day
    keeps its user in a span until the span has passed or the user is active
    again, when the next day takes over. So a user is never counted twice, and
    the figures are running sums of users that enter and leave, without a row
    for each day of each span.
    """
    ahead = F.lead("event_date").over(Window.partitionBy("user_id").orderBy("event_date"))
    active = days.where("user_id is not null").select("user_id", "event_date").distinct().withColumn("next", ahead)
    moves = [F.struct(F.col("event_date").alias("date"), F.lit(1).alias("dau"), *[F.lit(1).alias(name) for name in SPANS])]
    for name, span in SPANS.items():
        leaves = F.least(F.date_add("event_date", span), F.coalesce("next", F.date_add("event_date", span)))
        moves.append(F.struct(leaves.alias("date"), F.lit(0).alias("dau"), *[F.lit(-int(n == name)).alias(n) for n in SPANS]))
    moved = active.select(F.explode(F.array(*moves)).alias("m")).select("m.*")
    per_day = moved.groupBy("date").agg(*[F.sum(c).alias(c) for c in ("dau", *SPANS)])
    # One row per day from here on.
    so_far = Window.orderBy("date")
    per_day = per_day.select(F.col("date").alias("event_date"), "dau", *[F.sum(c).over(so_far).alias(c) for c in SPANS])
    present = days.select("event_date").distinct().join(per_day, "event_date", "left")
    counts = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("dau", *SPANS)]
    return present.select("event_date", *counts).withColumn("stickiness", rate_of_counts("dau", "mau"))
