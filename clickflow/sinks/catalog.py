"""Keeping catalog entries in line with the files of their tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from clickflow.plans.warehouse import find_paths

_CHANGE = "table_name string, item string, name string, change string"


def _partitions(spark: SparkSession, path: str, parts: Sequence[str]) -> set[str]:
    """The partitions stored under a path, as 'year=2026/month=6/day=3'."""
    found = find_paths(spark, "/".join([path, *(f"{p}=*" for p in parts)])) if parts else []
    return {"/".join(p.split("/")[-len(parts) :]) for p in found}


def _refresh(spark: SparkSession, name: str, path: str, parts: Sequence[str]) -> list[tuple[str, str, str]]:
    """Update one existing entry in place; the differences found: item, name, change."""
    entry = {f.name: f.dataType for f in spark.table(name).schema}
    stored = {f.name: f.dataType for f in spark.read.option("mergeSchema", "true").parquet(path).schema}
    changes = [("column", c, "removed") for c in entry if c not in stored]
    added = [c for c in stored if c not in entry]
    if added:
        spark.sql(f"ALTER TABLE {name} ADD COLUMNS ({', '.join(f'`{c}` {stored[c].simpleString()}' for c in added)})")
    changes += [("column", c, "added") for c in added]
    for column in (c for c in stored if c in entry and c not in parts and entry[c] != stored[c]):
        _retype(spark, name, column, stored[column].json())
        changes.append(("column", column, "changed"))
    if parts:
        listed = {row[0] for row in spark.sql(f"SHOW PARTITIONS {name}").collect()}
        kept = _partitions(spark, path, parts)
        changes += [("partition", p, "added") for p in kept - listed] + [("partition", p, "removed") for p in listed - kept]
        # Adds what is missing from the entry and takes nothing away.
        spark.catalog.recoverPartitions(name)
    spark.catalog.refreshTable(name)
    return changes


def _retype(spark: SparkSession, name: str, column: str, kind: str) -> None:
    """Give a column of an entry another type, which SQL can't do for tables of files."""
    jvm, session = spark.sparkContext._jvm, spark._jsparkSession
    catalog = session.sessionState().catalog()
    table = session.sessionState().sqlParser().parseTableIdentifier(name)
    schema = catalog.getTableMetadata(table).dataSchema()
    fields = [f if f.name() != column else f.copy(f.name(), jvm.org.apache.spark.sql.types.DataType.fromJson(kind), f.nullable(), f.metadata()) for f in schema.fields()]
    new = jvm.org.apache.spark.sql.types.StructType()
    for field in fields:
        new = new.add(field)
    catalog.alterTableDataSchema(table, new)


def refresh_catalog(spark: SparkSession, tables: Mapping[str, tuple[str, Sequence[str]]], database: str = "default") -> DataFrame:
    """Bring the entries of tables in line with their files, and log what differed.

    ``tables`` gives the path and partition columns of each. A new table is
    registered. Of a known one, new columns and partitions are added and changed
    types are taken over, in the entry as it stands; what is no longer stored is
    only logged, and stays. One row per difference: table_name, item ('table',
    'column' or 'partition'), name, change ('added', 'changed' or 'removed').
    """
    log = []
    for table, (path, parts) in tables.items():
        name = f"`{database}`.`{table}`"
        if spark.catalog.tableExists(name):
            log += [(table, *change) for change in _refresh(spark, name, path, parts)]
            continue
        spark.catalog.createTable(name, path=path, source="parquet", mergeSchema="true")
        if parts:
            spark.catalog.recoverPartitions(name)
        log.append((table, "table", table, "added"))
    return spark.createDataFrame(log, _CHANGE)
