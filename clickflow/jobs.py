"""Runnable jobs over a folder of Parquet tables.

Each function takes ``(spark, base_dir)``, reads the tables it needs as
``<base_dir>/<table>.parquet`` and returns a DataFrame. Jobs that write
tables put them in a fresh folder under the session's shared checkpoint
folder (see :mod:`clickflow.workspace`) and return what they read back.

Tables: ``raw_events`` (parsed raw events with file provenance),
``landing_lines`` (raw JSON lines not yet loaded), ``landed_objects``
(storage notices), ``warehouse_events`` (the fact table as last loaded),
``ingest_log`` (processing runs), ``product_catalog`` and
``declared_fields`` (the declared raw schema).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.model import PARTITION_COLUMNS, WAREHOUSE_COLUMNS
from clickflow.operators import audits, baskets, cleaning, faults, history, identities, metrics, quality, rules, sessions
from clickflow.plans import active_users, backfill, batch, ingest, load
from clickflow.plans.active_users import USER_DAYS, load_with_user_days
from clickflow.plans.catch_up import RUN_LOG, catch_up
from clickflow.plans.erasure import LINES, RAW, erase_users
from clickflow.plans.warehouse import FACTS, SESSIONS, Warehouse, load_batch, publish_facts
from clickflow.sinks import writers
from clickflow.sinks.catalog import refresh_catalog
from clickflow.sources.landing import observed_keys, parse_json_lines
from clickflow.sources.tables import declared_schema, read_table
from clickflow.streaming.metrics import read_metrics, run_incremental_metrics
from clickflow.workspace import fresh_dir


def _raw(spark: SparkSession, base_dir: str) -> DataFrame:
    return batch.conform(read_table(spark, base_dir, "raw_events"))


def _clean(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleaning.clean_events(_raw(spark, base_dir))


def _batch_facts(spark: SparkSession, base_dir: str) -> DataFrame:
    return _clean(spark, base_dir).select(*WAREHOUSE_COLUMNS)


def _warehouse(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "warehouse_events").select(*WAREHOUSE_COLUMNS)


def _declared_names(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "declared_fields").select("field_name")


# Cleaning -------------------------------------------------------------------


def clean_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean raw_events: parse, validate, deduplicate, fill prices (exact medians), add dates."""
    return _clean(spark, base_dir)


def parse_timestamps(spark: SparkSession, base_dir: str) -> DataFrame:
    """raw_events with the event time text replaced by a UTC timestamp (null if malformed)."""
    return cleaning.parse_timestamps(_raw(spark, base_dir))


def drop_invalid_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parsed raw_events rows with a user, a parsed time and an allowed type; repeats kept."""
    return cleaning.drop_invalid_rows(cleaning.parse_timestamps(_raw(spark, base_dir)))


def dedupe_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """One raw_events row per event_id (null ids one key), the latest landed copy."""
    return cleaning.dedupe_events(_raw(spark, base_dir))


def impute_price(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid, deduplicated rows with null prices filled from approximate medians."""
    return cleaning.impute_price(cleaning.valid_deduped(_raw(spark, base_dir)), exact=False)


def impute_price_exact(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid, deduplicated rows with null prices filled from exact lower-middle medians."""
    return cleaning.impute_price(cleaning.valid_deduped(_raw(spark, base_dir)), exact=True)


def date_partitions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parsed raw_events with event_date, year, month and day of the UTC time."""
    return cleaning.add_date_partitions(cleaning.parse_timestamps(_raw(spark, base_dir)))


def rejected_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw rows that cleaning removes, each with its first reason, as written beside the clean table."""
    checked = _checked(spark, base_dir, "rejected_rows")
    checked.publish_facts()
    return checked.rejected


def price_imputation_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every clean row whose raw price was null, with the filled value and its source."""
    return cleaning.price_fill_audit(cleaning.valid_deduped(_raw(spark, base_dir)), exact=True)


def product_median_prices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median price per product over clean rows with a product and a price."""
    return cleaning.median_prices(_clean(spark, base_dir), exact=False)


def conflicting_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Event ids whose raw copies disagree on the declared fields."""
    return audits.conflicting_duplicates(_raw(spark, base_dir))


# Sessions and metrics -------------------------------------------------------


def sessionize(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean events labelled with 30-minute-gap sessions."""
    return sessions.sessionize(_clean(spark, base_dir))


def session_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per supplied session and user: bounds, counts, revenue and conversion."""
    return sessions.session_summary(_clean(spark, base_dir), "session_id")


def session_summary_derived(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per gap-derived session: bounds, counts, revenue and conversion."""
    s = sessions.sessionize(_clean(spark, base_dir))
    out = sessions.session_summary(s, "reconstructed_session_id")
    return out.withColumnRenamed("reconstructed_session_id", "session_id")


def funnel_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Supplied sessions reaching a view, an add-to-cart and a purchase."""
    return sessions.funnel(_clean(spark, base_dir), "session_id")


def funnel_derived_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """The funnel over gap-derived sessions."""
    return sessions.funnel(sessions.sessionize(_clean(spark, base_dir)), "reconstructed_session_id")


def daily_active_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per day: exact distinct users, events and purchase revenue."""
    return metrics.daily_active_users(_clean(spark, base_dir))


def daily_active_users_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per day: approximate distinct users (HyperLogLog++), exact events and revenue."""
    return metrics.daily_active_users(_clean(spark, base_dir), approximate=True)


def first_ten_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten earliest days of the daily trend."""
    return metrics.first_days(metrics.daily_active_users(_clean(spark, base_dir)), 10)


def category_performance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per category: events, purchases, revenue and conversion, highest revenue first."""
    return metrics.category_performance(_clean(spark, base_dir))


def top_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten categories with the highest revenue, ranked."""
    return metrics.top_categories(metrics.category_performance(_clean(spark, base_dir)), 10)


def category_daily_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per day and category: events, purchases and revenue."""
    return metrics.category_daily_trend(_clean(spark, base_dir))


def product_performance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per product: events, purchases, revenue, users and conversion."""
    return metrics.product_performance(_clean(spark, base_dir))


def user_activity_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user: sessions, events, purchases, revenue, first and last activity, active days."""
    return metrics.user_activity_summary(_clean(spark, base_dir))


def daily_funnel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per session start day: sessions and the sessions reaching each funnel stage."""
    return metrics.daily_funnel(_clean(spark, base_dir))


def abandoned_cart_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Supplied sessions with an add-to-cart and no purchase."""
    return metrics.abandoned_cart_sessions(_clean(spark, base_dir))


def late_arrivals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean rows by landing day and days between event and landing."""
    return metrics.late_arrivals(_clean(spark, base_dir))


def shared_session_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Supplied session ids carrying events of more than one user."""
    return metrics.shared_session_ids(_clean(spark, base_dir))


def session_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Supplied sessions against gap-derived sessions."""
    return metrics.session_reconciliation(sessions.sessionize(_clean(spark, base_dir)))


def orphan_product_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Products named by clean events but missing from the catalog."""
    return audits.orphan_product_events(_clean(spark, base_dir), read_table(spark, base_dir, "product_catalog"))


def category_catalog_mismatch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean events whose category differs from their product's catalog category."""
    return audits.category_catalog_mismatch(_clean(spark, base_dir), read_table(spark, base_dir, "product_catalog"))


def retention_cohorts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per first-activity day: users active again N days later, and their share."""
    return metrics.retention_cohorts(_clean(spark, base_dir))


def hourly_traffic(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per UTC hour of day: events, users, purchases and revenue."""
    return metrics.hourly_traffic(_clean(spark, base_dir))


def product_funnel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per product: sessions that viewed, carted and bought it."""
    return metrics.product_funnel(_clean(spark, base_dir))


def cart_to_purchase_latency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per session and product bought after being carted: seconds from first cart to first purchase."""
    return metrics.cart_to_purchase_latency(_clean(spark, base_dir))


def products_bought_together(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs of products bought in the same session, with the sessions of both and of each."""
    return baskets.products_bought_together(_clean(spark, base_dir))


def session_length_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per day: gap-derived sessions by duration and by number of events."""
    return sessions.session_length_distribution(session_summary_derived(spark, base_dir))


# Quality --------------------------------------------------------------------


def null_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Null share of user_id, event_timestamp, price and product_id in raw_events."""
    return quality.null_rates(_raw(spark, base_dir))


def duplicate_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of raw rows repeating an event_id."""
    return quality.duplicate_rate(_raw(spark, base_dir))


def invalid_type_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of raw rows whose event type is present but not allowed."""
    return quality.invalid_type_rate(_raw(spark, base_dir))


def _checked(spark: SparkSession, base_dir: str, purpose: str) -> batch.CheckedBatch:
    """raw_events cleaned and judged, with its report and quarantine written."""
    table = read_table(spark, base_dir, "raw_events")
    observed = quality.column_names(spark, [c for c in table.columns if c not in batch.PROVENANCE])
    return batch.check_batch(spark, batch.conform(table), fresh_dir(spark, purpose), observed, _declared_names(spark, base_dir))


def quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The quality report of raw_events against its clean result, as written."""
    return _checked(spark, base_dir, "quality_report").report


def quality_gate(spark: SparkSession, base_dir: str) -> DataFrame:
    """The verdict on raw_events, after its report is written; only if it passes is the fact table published."""
    checked = _checked(spark, base_dir, "quality_gate")
    checked.publish_facts()
    return quality.quality_gate(checked.report)


def per_file_quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality figures and verdict per landed file, each cleaned as its own batch."""
    return quality.per_batch_quality(_raw(spark, base_dir)).drop("landed_at")


def quality_by_landing_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per landing day: files, raw and clean rows, dropped share and failed files."""
    return quality.quality_by_landing_day(quality.per_batch_quality(_raw(spark, base_dir)))


def declared_rule_checks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each declared rule with the clean events that break it; these are written beside it."""
    tables = {"product_catalog": read_table(spark, base_dir, "product_catalog")}
    return rules.check_rules(_clean(spark, base_dir), rules.EVENT_RULES, tables, fresh_dir(spark, "rule_failures"))


def _lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "landing_lines")


def json_landing_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """landing_lines parsed under the declared schema, with file provenance."""
    schema = declared_schema(read_table(spark, base_dir, "declared_fields"))
    return parse_json_lines(_lines(spark, base_dir), schema, keep=("source_file", "line_no", "landed_at"))


def schema_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Declared names against the keys present in landing_lines."""
    return quality.schema_drift(observed_keys(_lines(spark, base_dir)), _declared_names(spark, base_dir))


def schema_drift_by_file(spark: SparkSession, base_dir: str) -> DataFrame:
    """Declared names against the keys present in each landed file."""
    obs = observed_keys(_lines(spark, base_dir), by=("source_file",))
    return quality.schema_drift(obs, _declared_names(spark, base_dir), by=("source_file",))


# Notices and ingest ----------------------------------------------------------


def object_notice_decode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run requests for created JSON event files, with decoded paths."""
    return ingest.run_requests(read_table(spark, base_dir, "landed_objects"))


def ingest_restart_plan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed event files never processed successfully."""
    return ingest.restart_plan(read_table(spark, base_dir, "landed_objects"), read_table(spark, base_dir, "ingest_log"))


# Warehouse loads -------------------------------------------------------------


def target_key_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keys stored more than once in warehouse_events."""
    return audits.target_key_audit(_warehouse(spark, base_dir))


def warehouse_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events that warehouse_events misses, doubles, holds outdated or without a source."""
    return audits.reconcile(_clean(spark, base_dir), _warehouse(spark, base_dir))


def upsert_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """warehouse_events after upserting the clean batch of raw_events by event_id."""
    return load.upsert(_warehouse(spark, base_dir), _batch_facts(spark, base_dir))


def warehouse_daily_active_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """The daily trend recomputed from the merged warehouse rows."""
    return metrics.daily_active_users(upsert_events(spark, base_dir))


def affected_partitions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Day partitions of warehouse_events the upsert of the clean batch must rewrite."""
    return load.affected_partitions(_warehouse(spark, base_dir), _batch_facts(spark, base_dir))


def _warehouse_copy(spark: SparkSession, base_dir: str, purpose: str, others: tuple[str, ...] = ()) -> Warehouse:
    """A new warehouse whose fact table holds warehouse_events; other tables keep their names."""
    copy = Warehouse(spark, fresh_dir(spark, purpose))
    change = copy.begin()
    change.replace(FACTS, _warehouse(spark, base_dir), PARTITION_COLUMNS)
    for name in others:
        change.replace(name, read_table(spark, base_dir, name))
    change.commit()
    return copy


def partition_overwrite_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """A year/month/day table of warehouse_events after the upsert, rewriting only touched days."""
    return staged_warehouse_load(spark, base_dir)


def staged_warehouse_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fact table after a staged delete-then-insert load of the clean batch."""
    copy = _warehouse_copy(spark, base_dir, "staged_load")
    load_batch(copy, _batch_facts(spark, base_dir))
    return copy.read(FACTS)


def warehouse_publish(spark: SparkSession, base_dir: str) -> DataFrame:
    """The session table, published in one step with the merged facts and the daily table."""
    copy = _warehouse_copy(spark, base_dir, "publish")
    publish_facts(copy, _batch_facts(spark, base_dir))
    return copy.read(SESSIONS)


def rolling_active_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily, weekly and monthly active users after a load, from the stored users of each day."""
    copy = _warehouse_copy(spark, base_dir, "active_users")
    load_with_user_days(copy, _batch_facts(spark, base_dir))
    return active_users.rolling_active_users(copy.read(USER_DAYS))


def date_range_backfill(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fact table after replaying 2026-06-03..2026-06-05 through cleaning."""
    copy = _warehouse_copy(spark, base_dir, "backfill")
    backfill.backfill_days(copy, _raw(spark, base_dir), dt.date(2026, 6, 3), dt.date(2026, 6, 5))
    return copy.read(FACTS)


def incremental_file_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fact table after loading every file of landing_lines, each cleaned and judged on its own."""
    copy = _warehouse_copy(spark, base_dir, "file_ingest")
    schema = declared_schema(read_table(spark, base_dir, "declared_fields"))
    lines = ingest.stored_lines(spark, f"{base_dir}/landing_lines.parquet")
    ingest.ingest_lines(copy, lines, f"{copy.root}/_stream", f"{copy.root}/_file_reports", schema)
    return copy.read(FACTS)


def streaming_incremental_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Derived sessions kept current while the files of landing_lines are loaded."""
    copy = _warehouse_copy(spark, base_dir, "incremental_metrics")
    schema = declared_schema(read_table(spark, base_dir, "declared_fields"))
    lines = ingest.stored_lines(spark, f"{base_dir}/landing_lines.parquet")
    run_incremental_metrics(copy, lines, f"{copy.root}/_metrics", f"{copy.root}/_stream", schema)
    return read_metrics(spark, f"{copy.root}/_metrics")["session_summary"]


def catch_up_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """The log of a run that loads every landed file still pending and publishes the metrics."""
    copy = _warehouse_copy(spark, base_dir, "catch_up", (RUN_LOG,))
    landed = json_landing_scan(spark, base_dir).drop("line_no")
    rows = batch.conform(landed).unionByName(_raw(spark, base_dir))
    return catch_up(copy, read_table(spark, base_dir, "landed_objects"), rows)


def user_erasure(spark: SparkSession, base_dir: str, user_ids: tuple[str, ...] = ("U000001", "U000002")) -> DataFrame:
    """Rows erased per user and table from raw_events, landing_lines and warehouse_events."""
    erased = erase_users(_warehouse_copy(spark, base_dir, "erasure", (RAW, LINES)), user_ids)
    return erased.replace(FACTS, "warehouse_events", ["table_name"])


def inject_faults(spark: SparkSession, base_dir: str) -> DataFrame:
    """warehouse_events as raw rows with deterministic faults at rate 0.05."""
    return faults.inject_faults(faults.as_raw_rows(_warehouse(spark, base_dir)), 0.05, 42)


def event_version_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every version of each event of raw_events, and from when to when it stood."""
    return history.version_history(drop_invalid_rows(spark, base_dir))


def linked_user_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """The person that each user id of raw_events belongs to, by shared sessions."""
    return identities.linked_user_ids(_clean(spark, base_dir))


# Publishing ------------------------------------------------------------------


def batch_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole batch job over raw_events; returns the published fact table read back."""
    root = fresh_dir(spark, "batch_run")
    raw = _raw(spark, base_dir)
    table = read_table(spark, base_dir, "raw_events")
    observed = quality.column_names(spark, [c for c in table.columns if c not in batch.PROVENANCE])
    result = batch.run_batch(spark, raw, root, observed, _declared_names(spark, base_dir), enforce=True)
    back = spark.read.parquet(result.fact_path)
    return back.select(*_clean(spark, base_dir).columns)


def fact_partition_write(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean raw_events written partitioned by year/month/day, read back."""
    return writers.write_fact_table(_clean(spark, base_dir), fresh_dir(spark, "fact_write") + "/fact_events")


def _metric_tables(clean: DataFrame) -> dict[str, DataFrame]:
    return {
        "session_summary": sessions.session_summary(clean, "session_id"),
        "daily_active_users": metrics.daily_active_users(clean),
        "category_performance": metrics.category_performance(clean),
    }


def metric_table_write(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row counts of the session, daily and category tables as written and read back."""
    root = fresh_dir(spark, "metric_tables")
    clean = writers.write_table(_clean(spark, base_dir), f"{root}/clean_events")
    return writers.write_metric_tables(_metric_tables(clean), root)


def report_json_write(spark: SparkSession, base_dir: str) -> DataFrame:
    """The quality and funnel reports written as JSON and read back field by field."""
    checked = _checked(spark, base_dir, "reports")
    f = writers.write_json_report(sessions.funnel(checked.clean, "session_id"), f"{checked.root}/funnel_report")
    return writers.report_fields(checked.report, "data_quality_report").unionByName(writers.report_fields(f, "funnel_report"))


def catalog_register(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per partition of the clean fact table, read through its registered name."""
    path = fresh_dir(spark, "catalog") + "/fact_events"
    writers.write_fact_table(_clean(spark, base_dir), path)
    table = writers.register_table(spark, "fact_events", path)
    return table.groupBy("year", "month", "day").agg(F.count(F.lit(1)).alias("rows"))


def catalog_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """What a run over raw_events changes in a catalog that knows the fact table of warehouse_events."""
    root = fresh_dir(spark, "catalog_refresh")
    database = f"clickflow_{root.rsplit('/', 1)[-1]}"
    spark.sql(f"CREATE DATABASE {database}")
    facts = {"fact_events": (f"{root}/fact_events", PARTITION_COLUMNS)}
    writers.write_fact_table(_warehouse(spark, base_dir), f"{root}/fact_events")
    refresh_catalog(spark, facts, database)
    clean = writers.write_table(_clean(spark, base_dir), f"{root}/clean_events")
    writers.write_fact_table(clean, f"{root}/fact_events")
    made = _metric_tables(clean)
    writers.write_metric_tables(made, root)
    return refresh_catalog(spark, facts | {name: (f"{root}/{name}", ()) for name in made}, database)
