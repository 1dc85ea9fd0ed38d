"""The whole batch job: read, clean, report quality, gate, publish tables and reports.

Order of work:

1. find the row that cleaning keeps of each event and store it;
2. write the quarantine of rejected rows and the quality report, every run;
3. if the gate fails, stop before publishing anything else (``enforce=True``),
   or carry on and only report the verdict (``enforce=False``);
4. publish the fact table partitioned by year/month/day and read it back, so
   the metrics below start from stored files rather than from the cleaning
   lineage (which also makes them survive lost executors);
5. publish session_summary, daily_active_users and category_performance as
   Parquet tables and the funnel as a JSON report.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickflow.model import RAW_EVENT_SCHEMA
from clickflow.operators.cleaning import (
    clean_events,
    clean_from_key_survivors,
    invalid_rows,
    key_survivors,
    raw_versions,
    rejected_from_versions,
    repeated_key_hashes,
    valid_rows_of,
    version_survivors,
)
from clickflow.operators.metrics import category_performance, daily_active_users
from clickflow.operators.quality import clean_counts, raw_counts, report_of_counts, schema_drift
from clickflow.operators.sessions import funnel, session_summary, sessionize
from clickflow.sinks.writers import write_fact_table, write_json_report, write_table
from clickflow.workspace import fresh_dir

PROVENANCE = ("source_file", "landed_at")


class QualityGateFailed(RuntimeError):
    """Raised after the quality report is written when a batch fails the gate."""


@dataclass
class BatchResult:
    passed: bool
    report_path: str
    fact_path: str | None


def conform(raw: DataFrame, schema: T.StructType = RAW_EVENT_SCHEMA, keep=PROVENANCE) -> DataFrame:
    """Raw rows under the declared schema: declared fields by name and type, then provenance.

    A declared field the input lacks comes out as null.
    """
    have = {f.name: f.dataType for f in raw.schema.fields}
    cols = []
    for f in schema.fields:
        if have.get(f.name) == f.dataType:
            # Left as a bare column reference: a no-op cast or alias would make
            # otherwise identical plan branches look different and stop Spark
            # from reusing their shuffle.
            cols.append(F.col(f.name))
        elif f.name in have:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return raw.select(*cols, *[F.col(k) for k in keep if k in raw.columns])


@dataclass
class CheckedBatch:
    """A cleaned and judged batch: its report and quarantine are written, its tables not yet."""

    root: str
    report: DataFrame
    rejected: DataFrame
    clean: DataFrame
    passed: bool

    def publish_facts(self) -> DataFrame | None:
        """Publish the fact table if the batch passed; return it read back."""
        return write_fact_table(self.clean, f"{self.root}/fact_events") if self.passed else None


def _one_row(spark: SparkSession, counts: dict[str, int]) -> DataFrame:
    return spark.createDataFrame([tuple(int(v or 0) for v in counts.values())], ", ".join(f"`{k}` long" for k in counts))


def check_batch(
    spark: SparkSession, raw: DataFrame, output_root: str, observed_keys: DataFrame, declared_names: DataFrame
) -> CheckedBatch:
    """Clean a raw batch, and write the quarantine of rejected rows and its quality report.

    Whole rows are shuffled once, to find the surviving row of each key. These
    rows are stored in the shared folder, where later steps read them, also
    after losing an executor. Invalid rows are written as they are read, and only
    rows whose key has several valid rows are compared with each other.
    """
    root, staging = output_root.rstrip("/"), fresh_dir(spark, "batch")
    survivors = write_table(key_survivors(raw), f"{staging}/survivors")
    clean = clean_from_key_survivors(survivors).select(*clean_events(raw).columns)
    # Stored first, so that Spark knows their size when it plans the join.
    hashes = write_table(repeated_key_hashes(survivors), f"{staging}/repeated_keys")
    versions = raw_versions(write_table(valid_rows_of(raw, hashes), f"{staging}/repeated_rows"))
    dropped = rejected_from_versions(versions, version_survivors(versions), raw.columns)
    raw_seen = Observation()
    invalid = invalid_rows(raw.observe(raw_seen, *raw_counts()))
    rejected = write_table(invalid.unionByName(dropped), f"{root}/rejected_rows")
    raw_row = _one_row(spark, raw_seen.get | {"__distinct_keys": survivors.count()})
    clean_row = _one_row(spark, clean.agg(*clean_counts()).first().asDict())
    report = report_of_counts(raw_row, clean_row, schema_drift(observed_keys, declared_names))
    written = write_json_report(report, f"{root}/data_quality_report")
    passed = bool(written.select("passed").first()["passed"])
    return CheckedBatch(root, written, rejected, clean, passed)


def run_batch(
    spark: SparkSession,
    raw: DataFrame,
    output_root: str,
    observed_keys: DataFrame,
    declared_names: DataFrame,
    enforce: bool = True,
    derived_sessions: bool = False,
) -> BatchResult:
    """Run the whole batch job on ``raw`` (already under the declared schema).

    ``observed_keys`` (column ``key``) holds the field names actually present
    in the input and ``declared_names`` (column ``field_name``) the declared
    ones; schema drift compares the two.
    """
    checked = check_batch(spark, raw, output_root, observed_keys, declared_names)
    root, report_path = checked.root, f"{checked.root}/data_quality_report"
    if not checked.passed and enforce:
        raise QualityGateFailed(f"quality gate failed; report at {report_path}")
    fact_path = f"{root}/fact_events"
    fact = write_fact_table(checked.clean, fact_path)
    sessions_input = sessionize(fact) if derived_sessions else fact
    session_col = "reconstructed_session_id" if derived_sessions else "session_id"
    write_table(session_summary(sessions_input, session_col), f"{root}/session_summary")
    write_table(daily_active_users(fact), f"{root}/daily_active_users")
    write_table(category_performance(fact), f"{root}/category_performance")
    write_json_report(funnel(sessions_input, session_col), f"{root}/funnel_report")
    return BatchResult(passed=checked.passed, report_path=report_path, fact_path=fact_path)


def run_batch_from_json(
    spark: SparkSession,
    input_path: str,
    output_root: str,
    schema: T.StructType = RAW_EVENT_SCHEMA,
    enforce: bool = True,
    derived_sessions: bool = False,
) -> BatchResult:
    """The whole batch job over landed JSON Lines files (``*.json`` under ``input_path``).

    Lines are parsed under the declared schema; schema drift compares the
    declared names with the top-level keys actually present in the lines.
    """
    from clickflow.sources.landing import observed_keys, parse_json_lines

    lines = (
        spark.read.option("pathGlobFilter", "*.json")
        .option("recursiveFileLookup", "true")
        .text(input_path)
        .select(
            F.col("value").alias("line"),
            F.col("_metadata.file_path").alias("source_file"),
            F.col("_metadata.file_modification_time").alias("landed_at"),
        )
    )
    raw = parse_json_lines(lines, schema, keep=PROVENANCE)
    declared = spark.createDataFrame([(f.name,) for f in schema.fields], "field_name string")
    return run_batch(spark, raw, output_root, observed_keys(lines), declared, enforce, derived_sessions)
