"""Warehouse tables that readers see change together, in one step.

Under the warehouse folder::

    <table>/run=<id>/[year=../month=../day=../]   data files, never changed once written
    _commits/<number>/                            which folders make up each table

A change writes its data to new folders and then one commit, a list of the
folders that now make up every table. Spark marks a commit as complete with a
``_SUCCESS`` file, its last step. Readers use the latest complete commit: a job
that stops anywhere before that file leaves all tables as they were, and after
it all tables are new. Days that a change doesn't touch keep their files.

One job at a time may change a warehouse. Of two that begin from the same
commit the second fails to commit, and changes nothing. Folders that no commit
names any more are left for the storage's own retention rules.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from clickflow.model import EVENT_KEY, PARTITION_COLUMNS
from clickflow.operators.metrics import daily_active_users
from clickflow.operators.sessions import session_summary
from clickflow.plans.load import affected_partitions, remove_own_dir, shape_like, upsert
from clickflow.workspace import fresh_dir

#: The names of the tables that jobs keep in a warehouse.
FACTS, SESSIONS, DAILY_USERS = "fact_events", "session_summary", "daily_active_users"
_COMMIT = "name string, schema string, parts array<string>, folders array<string>"
_NULL_PART = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class _Table:
    """What a commit says of a table: its columns, partition columns and data folders."""

    schema: T.StructType
    parts: tuple[str, ...]
    folders: tuple[str, ...]


def find_paths(spark: SparkSession, pattern: str) -> list[str]:
    """The files and folders that match a path pattern, in any storage that Spark reads."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    return [status.getPath().toString() for status in found or []]


def partition_folder(row, parts: Sequence[str]) -> str:
    """The folder of a partition, below that of its run."""
    return "/".join(f"{p}={_NULL_PART if row[p] is None else row[p]}" for p in parts)


class Warehouse:
    """The tables under one folder, as of the latest commit."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def _commits(self, marker: str = "") -> list[int]:
        names = [p.removesuffix(marker).rsplit("/", 1)[-1] for p in find_paths(self.spark, f"{self.root}/_commits/*{marker}")]
        return sorted(int(n) for n in names)

    def _tables(self) -> dict[str, _Table]:
        done = self._commits("/_SUCCESS")
        if not done:
            return {}
        # One row per table, whose folders are at most one per stored day.
        rows = self.spark.read.schema(_COMMIT).json(f"{self.root}/_commits/{done[-1]}").collect()
        return {r["name"]: _Table(T.StructType.fromJson(json.loads(r["schema"])), tuple(r["parts"]), tuple(r["folders"])) for r in rows}

    def _frame(self, name: str, table: _Table, folders: Iterable[str]) -> DataFrame:
        paths = [f"{self.root}/{name}/{folder}" for folder in folders]
        if not paths:
            return self.spark.createDataFrame([], table.schema)
        reader = self.spark.read.schema(table.schema).option("basePath", f"{self.root}/{name}")
        return reader.parquet(*paths).select(*table.schema.names)

    def names(self) -> list[str]:
        return sorted(self._tables())

    def read(self, name: str) -> DataFrame:
        """The table as of the latest commit; a later commit doesn't change this frame."""
        table = self._tables()[name]
        return self._frame(name, table, table.folders)

    def begin(self) -> "Change":
        return Change(self)


class Change:
    """New contents for some tables, which readers see once :meth:`commit` is done."""

    def __init__(self, warehouse: Warehouse):
        self.warehouse, self.spark = warehouse, warehouse.spark
        self.number = max(warehouse._commits(), default=0) + 1
        self.tables = warehouse._tables()

    def read(self, name: str) -> DataFrame:
        """The table as this change leaves it so far."""
        return self.warehouse._frame(name, self.tables[name], self.tables[name].folders)

    def read_partitions(self, name: str, partitions: Iterable[str]) -> DataFrame:
        """The rows of some partitions only, named as by :func:`partition_folder`."""
        table, wanted = self.tables[name], set(partitions)
        return self.warehouse._frame(name, table, [f for f in table.folders if f.split("/", 1)[-1] in wanted])

    def _write(self, name: str, rows: DataFrame, parts: Sequence[str]) -> list[str]:
        run = f"run={uuid.uuid4().hex}"
        path = f"{self.warehouse.root}/{name}/{run}"
        if not parts:
            rows.write.parquet(path, compression="zstd")
            return [run]
        # Rebalancing gives each task few days, and splits a large day over several tasks.
        rows.hint("rebalance", *parts).write.partitionBy(*parts).parquet(path, compression="zstd")
        return [p[p.index(run) :] for p in find_paths(self.spark, "/".join([path, *(f"{p}=*" for p in parts)]))]

    def replace(self, name: str, rows: DataFrame, parts: Sequence[str] = ()) -> None:
        """Give the table these rows and columns, in place of all it had."""
        self.tables[name] = _Table(rows.schema, tuple(parts), tuple(self._write(name, rows, parts)))

    def replace_partitions(self, name: str, rows: DataFrame, partitions: Iterable[str]) -> None:
        """Give the named partitions these rows; one that gets none is gone. Others keep their files."""
        table, gone = self.tables[name], set(partitions)
        kept = [f for f in table.folders if f.split("/", 1)[-1] not in gone]
        new = self._write(name, shape_like(rows, table.schema), table.parts) if gone else []
        self.tables[name] = replace(table, folders=(*kept, *new))

    def upsert(self, name: str, batch: DataFrame, keys: Sequence[str] = (EVENT_KEY,), parts: Sequence[str] = PARTITION_COLUMNS) -> set[str]:
        """Replace the rows whose key the batch holds and add the batch, rewriting only the days concerned.

        The whole batch is staged first, shaped like the table. A table that
        doesn't exist yet starts with the batch. Returns the days concerned,
        named as by :func:`partition_folder`.
        """
        if name not in self.tables:
            self.replace(name, batch, parts)
            return {folder.split("/", 1)[-1] for folder in self.tables[name].folders}
        table = self.tables[name]
        staging = fresh_dir(self.spark, "staging")
        shape_like(batch, table.schema).write.parquet(staging, compression="zstd")
        try:
            staged = self.spark.read.schema(table.schema).parquet(staging)
            # One row per day that the batch touches.
            touched = affected_partitions(self.read(name), staged, keys, table.parts).select(*table.parts).collect()
            days = {partition_folder(r, table.parts) for r in touched}
            self.replace_partitions(name, upsert(self.read_partitions(name, days), staged, keys), days)
            return days
        finally:
            remove_own_dir(self.spark, staging)

    def commit(self) -> None:
        """Switch readers to the new contents."""
        rows = [(name, t.schema.json(), list(t.parts), list(t.folders)) for name, t in sorted(self.tables.items())]
        commit = self.spark.createDataFrame(rows, _COMMIT).coalesce(1)
        commit.write.mode("errorifexists").json(f"{self.warehouse.root}/_commits/{self.number}")


def load_batch(warehouse: Warehouse, batch: DataFrame, name: str = FACTS) -> None:
    """Upsert a batch into one table of the warehouse and publish it."""
    change = warehouse.begin()
    change.upsert(name, batch)
    change.commit()


def refresh_metrics(change: Change) -> None:
    """Compute the session and daily tables anew from the facts as a change leaves them."""
    facts = change.read(FACTS)
    change.replace(SESSIONS, session_summary(facts, "session_id"))
    change.replace(DAILY_USERS, daily_active_users(facts))


def publish_facts(warehouse: Warehouse, batch: DataFrame) -> None:
    """Upsert a clean batch into the facts, and publish the tables that are computed from them with it.

    Session and daily figures don't add up across batches (a batch may replace
    events of any day, and users repeat), so they are computed from the merged
    facts. All three tables change in one commit.
    """
    change = warehouse.begin()
    change.upsert(FACTS, batch)
    refresh_metrics(change)
    change.commit()
