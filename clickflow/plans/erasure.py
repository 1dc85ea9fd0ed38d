"""Erasing users from everything that a warehouse keeps of them."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickflow.plans.warehouse import FACTS, Warehouse, partition_folder, refresh_metrics
from clickflow.sources.landing import complete_object

#: Raw rows and raw lines, where a warehouse keeps them too.
RAW, LINES = "raw_events", "landing_lines"


def _given(user_id: Column, users: list[str]) -> Column:
    return F.when(user_id.isin(users), F.array(user_id)).otherwise(F.array().cast("array<string>"))


def _given_in_line(line: Column, users: list[str]) -> Column:
    """The given users that a line belongs to; a broken line belongs to all that it mentions."""
    mentioned = F.filter(F.array(*map(F.lit, users)).cast("array<string>"), lambda user: F.contains(line, user))
    return F.when(complete_object(line), _given(F.from_json(line, "user_id string")["user_id"], users)).otherwise(mentioned)


def erase_users(warehouse: Warehouse, user_ids: Iterable[str]) -> DataFrame:
    """Erase users from raw rows, raw lines and facts, and publish the metrics that remain.

    Returns the rows erased per user and table: user_id, table_name,
    rows_erased. Ids compare as exact text. All tables change in one commit, so
    a run that fails leaves each as it was. Only days of the fact table that
    hold such a user are written anew.

    Files of earlier commits still hold the users until the storage's retention
    rules remove them; set these rules to the time allowed for an erasure.
    """
    users = sorted(set(user_ids))
    change = warehouse.begin()
    belongs = {RAW: _given(F.col("user_id"), users), LINES: _given_in_line(F.col("line"), users), FACTS: _given(F.col("user_id"), users)}
    marked = {name: change.read(name).withColumn("__users", found) for name, found in belongs.items()}
    hits = [rows.select(F.explode("__users").alias("user_id"), F.lit(name).alias("table_name")) for name, rows in marked.items()]
    erased = reduce(DataFrame.union, hits).groupBy("user_id", "table_name").agg(F.count("*").alias("rows_erased")).checkpoint()

    for name in (RAW, LINES):
        change.replace(name, marked[name].where(F.size("__users") == 0).drop("__users"))
    parts = change.tables[FACTS].parts
    # One row per stored day at most.
    touched = marked[FACTS].where(F.size("__users") > 0).select(*parts).distinct().collect()
    days = {partition_folder(row, parts) for row in touched}
    change.replace_partitions(FACTS, change.read_partitions(FACTS, days).where(F.size(belongs[FACTS]) == 0), days)
    refresh_metrics(change)
    change.commit()

    asked = warehouse.spark.createDataFrame([(user, name) for user in users for name in belongs], "user_id string, table_name string")
    return asked.join(erased, ["user_id", "table_name"], "left").fillna(0, ["rows_erased"])
