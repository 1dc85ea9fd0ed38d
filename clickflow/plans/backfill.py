"""Backfill: replay a range of event days through cleaning and replace those days' partitions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.functions.timestamps import parse_iso_timestamp, utc_date
from clickflow.model import PARTITION_COLUMNS, WAREHOUSE_COLUMNS
from clickflow.operators.cleaning import clean_events
from clickflow.plans.warehouse import FACTS, Warehouse, partition_folder


def days_between(first: dt.date, last: dt.date) -> list[dt.date]:
    """Every calendar day from ``first`` to ``last`` inclusive."""
    return [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]


def backfill_days(warehouse: Warehouse, raw: DataFrame, first: dt.date, last: dt.date) -> None:
    """Replace the days ``first``..``last`` of the fact table with re-cleaned raw rows.

    The batch is the raw rows whose time parses to a UTC date in range,
    cleaned together (medians within this batch). Days in range receive
    exactly the batch rows (a day with none ends up empty); days outside keep
    their files. Readers see all days change at once. Running it twice gives
    the same table.
    """
    date = utc_date(parse_iso_timestamp(F.col("event_timestamp")))
    batch = clean_events(raw.filter(date.between(F.lit(first), F.lit(last)))).select(*WAREHOUSE_COLUMNS)
    days = [{"year": d.year, "month": d.month, "day": d.day} for d in days_between(first, last)]
    change = warehouse.begin()
    if FACTS in change.tables:
        change.replace_partitions(FACTS, batch, [partition_folder(d, PARTITION_COLUMNS) for d in days])
    else:
        change.replace(FACTS, batch, PARTITION_COLUMNS)
    change.commit()
