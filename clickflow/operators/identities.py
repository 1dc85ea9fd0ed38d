"""User ids that belong to one person, known by the sessions they share."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.operators.components import connected_components

#: Ids that stand for "no known user" and so are shared by many people.
PLACEHOLDERS = ("U000000",)


def linked_user_ids(events: DataFrame, placeholders: Sequence[str] = PLACEHOLDERS) -> DataFrame:
    """Per user id: ``person_id``, the smallest id it is linked to, and ``linked_ids``, how many there are.

    Ids that occur in one session are linked, and so are chains of them. Null
    session ids link nothing. Placeholders link nothing and have no row.

    Each id of a session is linked to the smallest one only, so a session with
    many ids gives no more links than it has ids.
    """
    known = events.where(F.col("user_id").isNotNull() & ~F.col("user_id").isin(list(placeholders)))
    members = known.select("session_id", "user_id").distinct()
    least = members.where("session_id is not null").groupBy("session_id").agg(F.min("user_id").alias("low"), F.max("user_id").alias("most"))
    shared = least.where("low != most").select("session_id", "low")
    links = members.join(shared, "session_id").where("user_id != low").select(F.col("user_id").alias("high"), "low")
    people = connected_components(links)
    # The smallest id of a group is no node of its own.
    sizes = people.groupBy("component").agg((F.count("*") + 1).alias("size"))
    return (
        members.select("user_id").distinct()
        .join(people, F.col("user_id") == F.col("node"), "left")
        .select("user_id", F.coalesce("component", "user_id").alias("person_id"))
        .join(sizes, F.col("person_id") == F.col("component"), "left")
        .select("user_id", "person_id", F.coalesce("size", F.lit(1)).cast("long").alias("linked_ids"))
    )
