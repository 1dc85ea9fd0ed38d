"""Cleaning a raw event batch.

Steps, in order (:func:`clean_events`):

1. parse the event time text (:func:`parse_timestamps`);
2. keep rows with a user, a parsed time and an allowed type (:func:`drop_invalid_rows`);
3. keep one row per ``event_id``, the latest landed copy (:func:`dedupe_events`);
4. fill missing prices with the product's median, else the batch median (:func:`impute_price`);
5. add the UTC date parts (:func:`add_date_partitions`).

The order matters: an invalid copy never displaces a valid one, and medians
see only valid, deduplicated rows. Every function accepts a frame holding only
the columns it uses.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickflow.functions.timestamps import parse_iso_timestamp, utc_date
from clickflow.model import EVENT_KEY, VALID_EVENT_TYPES

_TS = "event_timestamp"
_PARSED = "__parsed_ts"


def parse_timestamps(df: DataFrame, column: str = _TS) -> DataFrame:
    """Replace the event time text with a UTC timestamp; malformed text becomes null."""
    return df.withColumn(column, parse_iso_timestamp(F.col(column)))


def is_valid_event(
    user: Column | None = None,
    ts: Column | None = None,
    event_type: Column | None = None,
    allowed: Sequence[str] = VALID_EVENT_TYPES,
) -> Column:
    """The row-keeping predicate: a user, a parsed time and an allowed type."""
    user = F.col("user_id") if user is None else user
    ts = F.col(_TS) if ts is None else ts
    event_type = F.col("event_type") if event_type is None else event_type
    return user.isNotNull() & ts.isNotNull() & event_type.isNotNull() & event_type.isin(list(allowed))


def drop_invalid_rows(df: DataFrame, allowed: Sequence[str] = VALID_EVENT_TYPES) -> DataFrame:
    """Keep rows with a non-null user, a parsed timestamp and an allowed event type.

    Empty text, negative prices and nulls in other columns pass.
    """
    return df.filter(is_valid_event(allowed=allowed))


def dedupe_events(
    df: DataFrame,
    keys: Sequence[str] = (EVENT_KEY,),
    latest_by: str | None = "landed_at",
) -> DataFrame:
    """Keep one row per key; all null keys form one key.

    The survivor is the row with the greatest ``latest_by`` (the most recently
    landed copy); remaining ties go to the greatest row, so the choice is
    repeatable. This is a grouped ``max`` of a struct: it aggregates partially
    before the shuffle, so a hot key (a guest id, or the null key) is reduced
    on every map task instead of landing whole in one task.
    """
    keys = list(keys)
    cols = df.columns
    order = [latest_by] if latest_by and latest_by in cols else []
    rest = [c for c in cols if c not in keys and c not in order]
    if not order and not rest:
        return df.select(*keys).distinct()
    best = F.max(F.struct(*order, *rest)).alias("__best")
    return df.groupBy(*keys).agg(best).select(*keys, "__best.*").select(*cols)


def median_prices(df: DataFrame, exact: bool = True, price: str = "price", group: str = "product_id") -> DataFrame:
    """Median non-null price per non-null group value: (group, prices, median_price)."""
    priced = df.filter(F.col(price).isNotNull() & F.col(group).isNotNull())
    return priced.groupBy(group).agg(
        F.count(F.lit(1)).alias("prices"),
        _median_expr(price, exact).alias("median_price"),
    )


def _median_expr(price: str, exact: bool) -> Column:
    if exact:
        return F.expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY `{price}`)")
    return F.percentile_approx(F.col(price), 0.5)


def _price_range(price: Column) -> Column:
    """A coarse step of the price: never smaller for a greater price, and one of about 100,000."""
    size = F.floor(F.log1p(F.abs(price)) * 64)
    return F.when(F.isnan(price), 1 << 30).when(price < 0, -1 - size).otherwise(size)


def _batch_median(priced: DataFrame, price: str) -> DataFrame:
    """The exact lower-middle price of all rows: one row, column ``__batch_median``.

    Prices are counted where they are. The counts per price range show which
    range holds the middle, and only the prices of that range are put in order,
    so no task holds all distinct prices.
    """
    counts = priced.groupBy(F.col(price).alias("p")).agg(F.count(F.lit(1)).alias("n"))
    counts = counts.withColumn("range", _price_range(F.col("p")))
    # One row per range: a bounded number, whatever the data.
    upto = F.sum("n").over(Window.orderBy("range"))
    ranges = counts.groupBy("range").agg(F.sum("n").alias("n"))
    ranges = ranges.select("range", (upto - F.col("n")).alias("before"), upto.alias("upto"), F.sum("n").over(Window.partitionBy()).alias("all"))
    middle = ranges.where("2 * before < all and 2 * upto >= all").select("range", "before", "all")
    within = counts.join(F.broadcast(middle), "range")
    reached = F.col("before") + F.sum("n").over(Window.orderBy("p"))
    within = within.select("p", (2 * reached >= F.col("all")).alias("reached"))
    return within.agg(F.min(F.when(F.col("reached"), F.col("p"))).alias("__batch_median"))


def _fill_missing(df: DataFrame, exact: bool, price: str, group: str, by: Sequence[str] = ()) -> DataFrame:
    """Rows with a null price, with the product and batch medians attached.

    ``by`` names batch columns (for example ``source_file``): medians are then
    computed within each batch value.
    """
    by = list(by)
    priced = df.filter(F.col(price).isNotNull())
    if exact and not by:
        batch_median = _batch_median(priced, price)
    else:
        batch_median = priced.groupBy(*by).agg(_median_expr(price, exact).alias("__batch_median"))
    missing = df.filter(F.col(price).isNull())
    if group in df.columns:
        product_medians = (
            priced.filter(F.col(group).isNotNull())
            .groupBy(*by, group)
            .agg(_median_expr(price, exact).alias("__product_median"))
        )
        missing = missing.join(product_medians, on=[*by, group], how="left")
    else:
        missing = missing.withColumn("__product_median", F.lit(None).cast("double"))
    if by:
        return missing.join(batch_median, on=by, how="left")
    # The batch median is one row by construction, so broadcasting it is safe.
    return missing.crossJoin(F.broadcast(batch_median))


def impute_price(
    df: DataFrame,
    exact: bool = True,
    price: str = "price",
    group: str = "product_id",
    by: Sequence[str] = (),
) -> DataFrame:
    """Fill a null price with the group's median price in this batch, else the batch median.

    Medians are lower-middle observed values (``exact=True``, via
    ``percentile_disc``) or ``percentile_approx`` sketches. If no row has a
    price, prices stay null. Only the rows that need a value take part in the
    join with the per-product medians; priced rows pass straight through, so
    the large side of the batch is never shuffled for the fill.
    """
    cols = df.columns
    filled = _fill_missing(df, exact, price, group, by).withColumn(
        price, F.coalesce(F.col("__product_median"), F.col("__batch_median"))
    )
    return df.filter(F.col(price).isNotNull()).unionByName(filled.select(*cols))


def price_fill_audit(df: DataFrame, exact: bool = True, price: str = "price", group: str = "product_id") -> DataFrame:
    """For each row whose price was null: the value filled and where it came from.

    ``source`` is 'product' when the product had a priced row, 'batch' when the
    batch median was used and 'none' when no price existed.
    """
    m = _fill_missing(df, exact, price, group)
    return m.select(
        F.col(EVENT_KEY),
        F.col(group) if group in df.columns else F.lit(None).cast("string").alias(group),
        F.coalesce(F.col("__product_median"), F.col("__batch_median")).alias("filled_price"),
        F.when(F.col("__product_median").isNotNull(), "product")
        .when(F.col("__batch_median").isNotNull(), "batch")
        .otherwise("none")
        .alias("source"),
    )


def add_date_partitions(df: DataFrame, ts: str = _TS) -> DataFrame:
    """Add ``event_date`` and its ``year``, ``month``, ``day`` in UTC; null times give nulls."""
    date = utc_date(F.col(ts))
    return df.withColumn("event_date", date).withColumns(
        {"year": F.year("event_date"), "month": F.month("event_date"), "day": F.dayofmonth("event_date")}
    )


def valid_deduped(raw: DataFrame, allowed: Sequence[str] = VALID_EVENT_TYPES, by: Sequence[str] = ()) -> DataFrame:
    """Steps 1-3 of cleaning: parsed, valid and one row per ``event_id``.

    The survivor choice sees the raw time text as well as the parsed time, so
    the same survivor is chosen wherever this is used (clean rows and the
    quarantine of rejected rows agree).
    """
    parsed = raw.withColumn(_PARSED, parse_iso_timestamp(F.col(_TS)))
    valid = parsed.filter(is_valid_event(ts=F.col(_PARSED), allowed=allowed))
    survivors = dedupe_events(valid, keys=(*by, EVENT_KEY)) if EVENT_KEY in raw.columns else valid
    return survivors.withColumn(_TS, F.col(_PARSED)).drop(_PARSED)


def clean_events(
    raw: DataFrame,
    exact_median: bool = True,
    allowed: Sequence[str] = VALID_EVENT_TYPES,
    by: Sequence[str] = (),
) -> DataFrame:
    """Clean a raw batch: parse, validate, deduplicate, fill prices and add UTC dates.

    Columns keep their input order, then ``event_date``, ``year``, ``month``, ``day``.
    ``by`` cleans each value of those columns (for example each landed file)
    as its own batch: keys and medians are then local to it.
    """
    rows = valid_deduped(raw, allowed, by)
    if "price" in rows.columns:
        rows = impute_price(rows, exact=exact_median, by=by)
    return add_date_partitions(rows)


_REASONS = ("missing_user", "bad_timestamp", "invalid_event_type")


def _rejection_code(allowed: Sequence[str]) -> Column:
    return (
        F.when(F.col("user_id").isNull(), 1)
        .when(parse_iso_timestamp(F.col(_TS)).isNull(), 2)
        .when(F.col("event_type").isNull() | ~F.col("event_type").isin(list(allowed)), 3)
        .otherwise(0)
    )


def raw_versions(raw: DataFrame, allowed: Sequence[str] = VALID_EVENT_TYPES) -> DataFrame:
    """Distinct raw rows with their parsed time, copy count and rejection code.

    ``__code`` is 0 for a valid row, else 1 missing user, 2 bad timestamp,
    3 invalid event type (the first that applies). Collapsing exact copies is
    a partially aggregated hash aggregation, so copies never travel one by one.
    """
    ts, code = parse_iso_timestamp(F.col(_TS)), _rejection_code(allowed)
    # The code depends only on the row, so it is carried as an aggregate of
    # each version; as an aggregate output, filters on it stay above the
    # shared aggregation instead of splitting it into separate scans.
    return raw.withColumn(_PARSED, ts).groupBy(*raw.columns, _PARSED).agg(
        F.count(F.lit(1)).alias("__copies"), F.max(code).alias("__code")
    )


def _survivor_order(vcols: Sequence[str]) -> tuple[list[str], list[str]]:
    order = ["landed_at"] if "landed_at" in vcols else []
    rest = [c for c in vcols if c not in (EVENT_KEY, "landed_at", "__copies", "__code")]
    return order, rest


def version_survivors(versions: DataFrame) -> DataFrame:
    """Per event_id, the surviving valid version (``__best``) and its valid copy count.

    The survivor is the greatest valid version, the same row that
    :func:`valid_deduped` keeps. Reading the copy count here keeps this
    branch's input identical to the others, so they share one shuffle.
    """
    valid = versions.filter(F.col("__code") == 0)
    order, rest = _survivor_order(valid.columns)
    return valid.groupBy(EVENT_KEY).agg(
        F.max(F.struct(*order, *rest)).alias("__best"), F.sum("__copies").alias("__valid_copies")
    )


def survivor_rows(survivors: DataFrame) -> DataFrame:
    """The surviving rows as cleaning's steps 1-3 leave them (parsed time in place)."""
    fields = [f.name for f in survivors.schema["__best"].dataType.fields]
    out = [c for c in fields if c != _PARSED]
    rows = survivors.select(EVENT_KEY, *[F.col(f"__best.{c}").alias(c) for c in fields])
    cols = [EVENT_KEY, *out]
    return rows.withColumn(_TS, F.col(_PARSED)).select(*cols)


def rejected_from_versions(versions: DataFrame, survivors: DataFrame, cols: Sequence[str]) -> DataFrame:
    """The quarantine: invalid versions with their reason, dropped copies as 'duplicate'."""
    cols = list(cols)

    def expand(df: DataFrame, n: str, why) -> DataFrame:
        return df.select(*cols, why.alias("reason"), F.explode(F.sequence(F.lit(1), F.col(n))).alias("__i")).drop("__i")

    reason = F.element_at(F.array(*[F.lit(r) for r in _REASONS]), F.col("__code"))
    invalid = expand(versions.filter(F.col("__code") > 0), "__copies", reason)
    valid = versions.filter(F.col("__code") == 0)
    order, rest = _survivor_order(valid.columns)
    matched = valid.alias("v").join(
        survivors.filter(F.col("__valid_copies") > 1).alias("s"),
        F.col(f"v.{EVENT_KEY}").eqNullSafe(F.col(f"s.{EVENT_KEY}")),
        "inner",
    )
    is_survivor = F.struct(*[F.col(f"v.{c}") for c in order + rest]).eqNullSafe(F.col("s.__best"))
    dropped = matched.select(
        *[F.col(f"v.{c}") for c in cols],
        (F.col("v.__copies") - F.when(is_survivor, 1).otherwise(0)).alias("__n"),
    ).filter(F.col("__n") > 0)
    return invalid.unionByName(expand(dropped, "__n", F.lit("duplicate")))


def rejected_rows(raw: DataFrame, allowed: Sequence[str] = VALID_EVENT_TYPES) -> DataFrame:
    """The raw rows that cleaning removes, each with the first reason.

    Reasons, checked in order: 'missing_user', 'bad_timestamp',
    'invalid_event_type' (null or not allowed) and 'duplicate' (a valid row
    whose key was kept on another row). Clean rows plus these rows are exactly
    the raw rows.

    All raw rows are first collapsed to distinct versions with a copy count
    (:func:`raw_versions`). Invalid versions are re-expanded with their
    reason; each valid version is matched to its key's survivor and
    re-expanded to the number of copies cleaning dropped.
    """
    versions = raw_versions(raw, allowed)
    return rejected_from_versions(versions, version_survivors(versions), raw.columns)


def clean_from_survivors(survivors: DataFrame, exact_median: bool = True) -> DataFrame:
    """Cleaning's steps 4-5 applied to :func:`version_survivors` output."""
    rows = survivor_rows(survivors)
    if "price" in rows.columns:
        rows = impute_price(rows, exact=exact_median)
    return add_date_partitions(rows)


def key_survivors(raw: DataFrame, allowed: Sequence[str] = VALID_EVENT_TYPES) -> DataFrame:
    """Per event_id, the surviving row as steps 1-3 leave it and the number of valid rows (``__valid_copies``).

    An event_id without a valid row is there too, with 0 copies and all else null.
    """
    parsed = raw.withColumn(_PARSED, parse_iso_timestamp(F.col(_TS)))
    valid = is_valid_event(ts=F.col(_PARSED), allowed=allowed)
    order, rest = _survivor_order(parsed.columns)
    best = F.max(F.when(valid, F.struct(*order, *rest))).alias("__best")
    found = parsed.groupBy(EVENT_KEY).agg(best, F.count_if(valid).alias("__valid_copies"))
    fields = [F.col(f"__best.{_PARSED if c == _TS else c}").alias(c) for c in raw.columns if c != EVENT_KEY]
    return found.select(EVENT_KEY, *fields, "__valid_copies").select(*raw.columns, "__valid_copies")


def clean_from_key_survivors(survivors: DataFrame) -> DataFrame:
    """Cleaning's steps 4-5 applied to :func:`key_survivors` output."""
    return add_date_partitions(impute_price(survivors.filter("__valid_copies > 0").drop("__valid_copies")))


def invalid_rows(raw: DataFrame, allowed: Sequence[str] = VALID_EVENT_TYPES) -> DataFrame:
    """The rows that fail cleaning's row filter, each with its first reason; nothing is shuffled."""
    code = _rejection_code(allowed)
    return raw.filter(code > 0).withColumn("reason", F.element_at(F.array(*[F.lit(r) for r in _REASONS]), code))


def repeated_key_hashes(survivors: DataFrame) -> DataFrame:
    """Hashes of the keys with several valid rows, from :func:`key_survivors`: 8 bytes each."""
    return survivors.filter("__valid_copies > 1").select(F.xxhash64(EVENT_KEY).alias("__hash"))


def valid_rows_of(raw: DataFrame, key_hashes: DataFrame, allowed: Sequence[str] = VALID_EVENT_TYPES) -> DataFrame:
    """The valid raw rows whose key has one of these hashes."""
    hashed = raw.filter(_rejection_code(allowed) == 0).withColumn("__hash", F.xxhash64(EVENT_KEY))
    return hashed.join(key_hashes, "__hash", "left_semi").drop("__hash")
