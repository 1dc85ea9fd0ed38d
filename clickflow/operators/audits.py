"""Audits of keys and catalog data: conflicting copies, stored duplicates, catalog checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.model import EVENT_KEY, RAW_FIELDS

COMPARED = tuple(sorted(set(RAW_FIELDS) - {EVENT_KEY}))


def conflicting_duplicates(raw: DataFrame, fields=RAW_FIELDS) -> DataFrame:
    """Event ids whose repeated raw rows disagree on the declared fields.

    Versions are compared as structs, so null equals null and text is exact.
    Keys that repeat only as exact copies are absent.
    """
    return (
        raw.filter(F.col(EVENT_KEY).isNotNull())
        .groupBy(EVENT_KEY)
        .agg(
            F.count_distinct(F.struct(*fields)).alias("versions"),
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct("source_file").alias("files"),
            F.min("landed_at").alias("first_landed_at"),
            F.max("landed_at").alias("last_landed_at"),
        )
        .filter(F.col("versions") >= 2)
    )


def target_key_audit(target: DataFrame) -> DataFrame:
    """Keys stored more than once (null is one value): rows, distinct versions and days."""
    return (
        target.groupBy(EVENT_KEY)
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct(F.struct(*target.columns)).alias("versions"),
            F.count_distinct("event_date").alias("days"),
        )
        .filter(F.col("rows") > 1)
    )


def orphan_product_events(clean: DataFrame, catalog: DataFrame) -> DataFrame:
    """Products named by clean events but absent from the catalog (exact text).

    Events are reduced to one row per product before the anti join, so the
    join compares product lists, not events.
    """
    products = (
        clean.filter(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.min("event_timestamp").alias("first_seen"),
            F.max("event_timestamp").alias("last_seen"),
        )
    )
    return products.join(catalog.select("product_id"), on="product_id", how="left_anti")


def category_catalog_mismatch(clean: DataFrame, catalog: DataFrame) -> DataFrame:
    """Clean events whose category is null or differs (exact text) from the catalog's."""
    carried = clean.groupBy("product_id", F.col("category").alias("event_category")).agg(
        F.count(F.lit(1)).alias("events")
    )
    cat = catalog.select("product_id", F.col("category").alias("catalog_category"))
    return (
        carried.join(cat, on="product_id", how="inner")
        .filter(F.col("event_category").isNull() | (F.col("event_category") != F.col("catalog_category")))
        .select("product_id", "event_category", "catalog_category", "events")
    )


def reconcile(lake: DataFrame, warehouse: DataFrame, key: str = EVENT_KEY, compared=COMPARED) -> DataFrame:
    """The keys on which two tables of events disagree, and how.

    Columns: the key; ``status``: 'repeated' (several warehouse rows), 'missing'
    (only in the lake), 'extra' (only in the warehouse) or 'changed' (other
    values); ``warehouse_rows``; and ``changed_columns``, the sorted names of
    the compared columns that differ. Null keys are one key, null equals null
    and NaN equals NaN; text compares exactly.

    Both tables are put under each other and reduced per key in one partially
    aggregated shuffle, so a key with very many rows needs no join.
    """
    values = F.struct(*compared)
    sides = [
        table.select(key, F.when(F.lit(mine), values).alias("lake"), F.when(F.lit(not mine), values).alias("stored"))
        for table, mine in ((lake, True), (warehouse, False))
    ]
    both = sides[0].unionByName(sides[1]).groupBy(key).agg(
        F.max("lake").alias("lake"), F.max("stored").alias("stored"), F.count("stored").alias("warehouse_rows")
    )
    differing = [F.when(~F.col(f"lake.{c}").eqNullSafe(F.col(f"stored.{c}")), F.lit(c)) for c in sorted(compared)]
    status = (
        F.when(F.col("warehouse_rows") > 1, "repeated")
        .when(F.col("stored").isNull(), "missing")
        .when(F.col("lake").isNull(), "extra")
        .when(F.size("changed_columns") > 0, "changed")
    )
    both = both.withColumn("changed_columns", F.filter(F.array(*differing), lambda c: c.isNotNull())).withColumn("status", status)
    names = F.when(F.col("status") == "changed", F.col("changed_columns")).otherwise(F.array().cast("array<string>"))
    return both.where("status is not null").select(key, "status", "warehouse_rows", names.alias("changed_columns"))
