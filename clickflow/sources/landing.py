"""Raw JSON Lines events: permissive parsing under a declared schema, and key observation.

A landed file holds one JSON object per line. Lines are parsed with
``from_json`` under the declared schema, never an inferred one:

* keys match exactly (case-sensitive); undeclared keys are ignored;
* a missing key or JSON null gives null; a value of the wrong type gives
  null for that field only (a number in a text field keeps its JSON text);
* a line that is not one complete JSON object gives a row of nulls;
* blank lines give no row.
"""

from __future__ import annotations

import sys

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickflow.model import RAW_EVENT_SCHEMA


def complete_object(line: Column | str) -> Column:
    """True when the text is one JSON object and nothing else.

    The JSON functions stop reading after the first value, so text behind an
    object shows only when the line is put inside a list and inside an object.
    """
    c = F.col(line) if isinstance(line, str) else line
    alone = F.json_array_length(F.concat(F.lit("["), c, F.lit("]"))) == 1
    inside = F.size(F.json_object_keys(F.concat(F.lit('{"v":'), c, F.lit("}")))) == 1
    return F.coalesce(F.json_object_keys(c).isNotNull() & alone & inside, F.lit(False))


def _finite(value: Column, kind: T.DataType) -> Column:
    """A parsed value; numbers that are infinite or not a number are null."""
    if not isinstance(kind, T.DoubleType):
        return value
    return F.when(value.between(-sys.float_info.max, sys.float_info.max), value)


def _blank(line: Column) -> Column:
    return line.rlike(r"^\s*$")


def parse_json_lines(
    lines: DataFrame,
    schema: T.StructType = RAW_EVENT_SCHEMA,
    line_col: str = "line",
    keep: tuple[str, ...] | None = None,
) -> DataFrame:
    """Parse a column of JSON text lines into the declared fields.

    ``keep`` names columns carried unchanged after the parsed fields (by default
    every column except the line itself). Blank lines are dropped.
    """
    keep = tuple(c for c in lines.columns if c != line_col) if keep is None else keep
    line = F.col(line_col)
    parsed = F.from_json(line, schema, {"mode": "PERMISSIVE"})
    whole = complete_object(line)
    fields = [F.when(whole, _finite(parsed[f.name], f.dataType)).alias(f.name) for f in schema.fields]
    return lines.filter(line.isNotNull() & ~_blank(line)).select(*fields, *[F.col(c) for c in keep])


def observed_keys(lines: DataFrame, line_col: str = "line", by: tuple[str, ...] = ()) -> DataFrame:
    """Distinct top-level keys over the lines that are complete JSON objects.

    Returns one row per (``by``..., ``key``), with a null key where lines have
    none. Distinct keys are few, so the
    partial aggregation before the shuffle keeps this cheap at any size.
    """
    line = F.col(line_col)
    return (
        lines.filter(complete_object(line))
        .select(*[F.col(c) for c in by], F.explode_outer(F.json_object_keys(line)).alias("key"))
        .distinct()
    )


def read_json_events(
    spark: SparkSession,
    path: str,
    schema: T.StructType = RAW_EVENT_SCHEMA,
    path_glob: str = "*.json",
) -> DataFrame:
    """Read landed JSON Lines files under the declared schema, with file provenance.

    Each line is read as text and parsed by :func:`parse_json_lines`, so the
    result equals the line-level parse. ``source_file`` is the file's path and
    ``landed_at`` its modification time.
    """
    text = (
        spark.read.option("pathGlobFilter", path_glob)
        .option("recursiveFileLookup", "true")
        .text(path)
        .select(
            F.col("value").alias("line"),
            F.col("_metadata.file_path").alias("source_file"),
            F.col("_metadata.file_modification_time").alias("landed_at"),
        )
    )
    return parse_json_lines(text, schema)
