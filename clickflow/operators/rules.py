"""Quality rules declared as data, checked together in one pass over the rows.

A rule names a column and a check, so a team adds one without changing code.
All rules are compiled into one list per row of those it breaks. Checks of single
values are plain expressions. ``unique`` and ``found_in`` need other rows: their
values are counted or looked up once each, partially aggregated, and only the
values at fault are joined back, so that a value held by very many rows is never
gathered. Failing rows are written while the same pass counts them.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from clickflow.model import EVENT_KEY, VALID_EVENT_TYPES


@dataclass(frozen=True)
class Rule:
    """A check of one column.

    ``check`` is 'not_null', 'unique', 'one_of' (``value``: a list),
    'at_least' (a number) or 'found_in' (``value``: a table and its column).
    A null passes all but 'not_null' and 'unique', for which it is a value like
    any other. NaN fails 'at_least'. Text compares exactly.
    """

    column: str
    check: str
    value: Any = None

    @property
    def name(self) -> str:
        return f"{self.column}:{self.check}"


EVENT_RULES = (
    Rule("user_id", "not_null"),
    Rule("event_timestamp", "not_null"),
    Rule("price", "not_null"),
    Rule(EVENT_KEY, "unique"),
    Rule("event_type", "one_of", VALID_EVENT_TYPES),
    Rule("price", "at_least", 0),
    Rule("product_id", "found_in", ("product_catalog", "product_id")),
)


def _broken_by_value(rule: Rule, column: Column) -> Column | None:
    """When a value breaks the rule by itself; None for rules that need other rows."""
    match rule.check:
        case "not_null":
            return column.isNull()
        case "one_of":
            return column.isNotNull() & ~column.isin(list(rule.value))
        case "at_least":
            return column.isNotNull() & ((column < rule.value) | F.isnan(column.cast("double")))
        case "unique" | "found_in":
            return None
    raise ValueError(f"unknown check {rule.check!r} of column {rule.column!r}")


def _values_at_fault(rows: DataFrame, rule: Rule, tables: Mapping[str, DataFrame]) -> DataFrame:
    """The distinct values (column ``v``) that break a 'unique' or 'found_in' rule."""
    values = rows.select(F.col(rule.column).alias("v"))
    if rule.check == "unique":
        return values.groupBy("v").count().where("count > 1").select("v")
    table, column = rule.value
    return values.where("v is not null").distinct().join(tables[table].select(F.col(column).alias("v")), "v", "left_anti")


def broken_rules(rows: DataFrame, rules: Sequence[Rule], tables: Mapping[str, DataFrame]) -> DataFrame:
    """The rows with one more column, ``rules``: the names of the rules that each breaks."""
    marked, broken = rows.select(F.struct(*rows.columns).alias("row")), []
    for i, rule in enumerate(rules):
        column = F.col("row")[rule.column]
        fails = _broken_by_value(rule, column)
        if fails is None:
            fault = _values_at_fault(rows, rule, tables).select(F.col("v").alias(f"v{i}"), F.lit(True).alias(f"fault{i}"))
            marked = marked.join(fault, column.eqNullSafe(F.col(f"v{i}")), "left")
            fails = F.col(f"fault{i}")
        broken.append(F.when(fails, F.lit(rule.name)))
    found = F.filter(F.array(*broken), lambda name: name.isNotNull())
    return marked.select("row", found.alias("rules"))


def check_rules(rows: DataFrame, rules: Sequence[Rule], tables: Mapping[str, DataFrame], failures_path: str) -> DataFrame:
    """Check the rows against all rules: rule, rows_checked, failed_rows, passed.

    Failing rows are written to ``failures_path``, once for each rule they
    break, with its name in column ``broken_rule``. Empty input passes.
    """
    names = [rule.name for rule in rules]
    if len(set(names)) < len(names):
        raise ValueError("a column can have each check once only")
    seen = Observation()
    failed = [F.count_if(F.array_contains("rules", name)).alias(name) for name in names]
    marked = broken_rules(rows, rules, tables).observe(seen, F.count(F.lit(1)).alias("rows"), *failed)
    failures = marked.where(F.size("rules") > 0).select("row.*", F.explode("rules").alias("broken_rule"))
    failures.write.mode("overwrite").parquet(failures_path)
    figures = seen.get
    out = [(name, figures.get("rows", 0), figures.get(name, 0), not figures.get(name, 0)) for name in names]
    return rows.sparkSession.createDataFrame(out, "rule string, rows_checked long, failed_rows long, passed boolean")
