"""File-by-file ingest: run requests from notices, restart planning and the streaming loader.

Landed JSON files are ingested with a Structured Streaming file source
(``*.json`` only, oldest first). Its checkpoint records every file it has
handed out, so after a stop the job resumes with the files not yet
processed and never reads a file twice. Each micro-batch may hold several
files; :func:`apply_files` gives the same result as applying them one at a
time in landing order:

* every file is cleaned as its own batch (keys and medians per file) and
  judged by the quality gate on its own; failing files are reported and
  skipped;
* for a key found in several passing files, the row of the last file (by
  landing time, then name) wins, as sequential upserts would leave it;
* the surviving rows are upserted into the warehouse's fact table.

A replayed micro-batch upserts the same rows again, which changes nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickflow.model import EVENT_KEY, RAW_EVENT_SCHEMA, WAREHOUSE_COLUMNS
from clickflow.operators.cleaning import clean_events
from clickflow.operators.quality import per_batch_quality
from clickflow.plans.warehouse import Warehouse, load_batch
from clickflow.sources.landing import parse_json_lines
from clickflow.sources.notices import decoded_notices

FILE = "source_file"


def run_requests(notices: DataFrame, output_prefix: str = "processed/", scheme: str = "s3://") -> DataFrame:
    """One run request per created JSON event file (bucket, decoded key).

    Redelivered notices and repeated creations collapse to one row, with the
    earliest creation time and the number of distinct notices.
    """
    created = decoded_notices(notices).filter(F.col("is_created") & F.col("is_event_file"))
    return created.groupBy("bucket", FILE).agg(
        F.min("event_time").alias("first_notice_at"), F.count_distinct("notice_id").alias("notices")
    ).select(
        "bucket",
        FILE,
        F.concat(F.lit(scheme), F.col("bucket"), F.lit("/"), F.col(FILE)).alias("input_path"),
        F.concat(F.lit(scheme), F.col("bucket"), F.lit("/" + output_prefix)).alias("output_path"),
        "first_notice_at",
        "notices",
    )


def restart_plan(notices: DataFrame, runs: DataFrame) -> DataFrame:
    """Event files still to process after a stop.

    A file is a candidate when its latest notice (by event time; a removal
    wins a tie) is a creation, and pending unless some run of it succeeded.
    Columns: source_file, landed_at (earliest creation), attempts (runs so
    far) and last_status (of the latest run by start time, then run id).
    """
    n = decoded_notices(notices).filter(F.col("is_event_file"))
    files = n.groupBy(FILE).agg(
        F.max(F.struct("event_time", (~F.col("is_created")).alias("removed"))).alias("__latest"),
        F.min(F.when(F.col("is_created"), F.col("event_time"))).alias("landed_at"),
    ).filter(~F.col("__latest.removed"))
    history = runs.groupBy(FILE).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.max(F.struct("started_at", "run_id", "status")).alias("__last"),
        F.bool_or(F.col("status") == "succeeded").alias("__done"),
    )
    j = files.join(history, on=FILE, how="left")
    return j.filter(~F.coalesce(F.col("__done"), F.lit(False))).select(
        FILE,
        "landed_at",
        F.coalesce(F.col("attempts"), F.lit(0)).cast("long").alias("attempts"),
        F.col("__last.status").alias("last_status"),
    )


def latest_file_rows(rows: DataFrame, keys: Sequence[str] = (EVENT_KEY,)) -> DataFrame:
    """For each key, the row of the last file holding it, by (landed_at, source_file)."""
    keys = list(keys)
    others = [c for c in rows.columns if c not in keys and c not in ("landed_at", FILE)]
    best = F.max(F.struct("landed_at", FILE, *others)).alias("__b")
    return rows.groupBy(*keys).agg(best).select(*keys, "__b.*").select(*rows.columns)


def prepare_files(
    raw: DataFrame,
    report_path: str | None = None,
    batch_id: int | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Per-file quality report and the rows to upsert: passing files cleaned alone, last file wins.

    ``raw`` holds the declared fields plus ``source_file`` and ``landed_at``.
    The report is also written under ``report_path`` (replacing this batch's
    part on a replay).
    """
    report = per_batch_quality(raw, FILE)
    if report_path:
        part = f"{report_path}/batch_id={batch_id if batch_id is not None else -1}"
        report.write.mode("overwrite").parquet(part)
        report = raw.sparkSession.read.schema(report.schema).parquet(part)
    passing = report.filter(F.col("passed")).select(FILE)
    clean = clean_events(raw.join(passing, on=FILE, how="left_semi"), by=(FILE,))
    return report, latest_file_rows(clean).select(*WAREHOUSE_COLUMNS)


def apply_files(
    warehouse: Warehouse,
    raw: DataFrame,
    report_path: str | None = None,
    batch_id: int | None = None,
) -> DataFrame:
    """Clean each file of ``raw`` on its own, gate it, and upsert the passing files.

    Returns the per-file quality report (also written under ``report_path``).
    """
    report, batch = prepare_files(raw, report_path, batch_id)
    load_batch(warehouse, batch)
    return report


def _relative_key(path_col: str, root_uri: str):
    prefix = root_uri.rstrip("/") + "/"
    return F.when(F.col(path_col).startswith(prefix), F.substring(F.col(path_col), len(prefix) + 1, 1 << 30)).otherwise(
        F.col(path_col)
    )


def qualified(spark: SparkSession, path: str) -> str:
    """The fully qualified URI of a path, as file metadata reports it."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.makeQualified(p).toUri().toString()


def landed_lines(spark: SparkSession, landing_dir: str, max_files_per_trigger: int = 1) -> DataFrame:
    """The lines of every JSON file under a folder, as a stream: line, landed_at, source_file.

    ``source_file`` is the file's key relative to ``landing_dir`` and
    ``landed_at`` its modification time.
    """
    return (
        spark.readStream.format("text")
        .option("pathGlobFilter", "*.json")
        .option("recursiveFileLookup", "true")
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .load(landing_dir)
        .select(
            F.col("value").alias("line"),
            F.col("_metadata.file_modification_time").alias("landed_at"),
            _relative_key("_metadata.file_path", qualified(spark, landing_dir)).alias(FILE),
        )
    )


def stored_lines(spark: SparkSession, table_path: str) -> DataFrame:
    """The lines of JSON files kept in a Parquet table (line, landed_at, source_file), as a stream.

    Each Parquet file that is added to the table is taken up once. It has to
    hold its JSON files whole.
    """
    schema = spark.read.parquet(table_path).schema
    # As a pattern that only matches itself, the path may name a single file too.
    lines = spark.readStream.schema(schema).parquet(f"{table_path[:-1]}[{table_path[-1]}]")
    return lines.where(F.col(FILE).endswith(".json")).select("line", "landed_at", FILE)


def ingest_lines(
    warehouse: Warehouse, lines: DataFrame, checkpoint_dir: str, report_path: str, schema: T.StructType = RAW_EVENT_SCHEMA
) -> None:
    """Load the files of a stream of lines that were not loaded before, then stop.

    Runs with an ``availableNow`` trigger, so a scheduler can start it whenever
    files land.
    """

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        raw = parse_json_lines(batch, schema, keep=(FILE, "landed_at"))
        apply_files(warehouse, raw, report_path, batch_id)

    query = (
        lines.writeStream.foreachBatch(each_batch)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
