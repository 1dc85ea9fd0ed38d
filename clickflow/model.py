"""The event data model: declared raw schema, allowed values and defaults."""

from __future__ import annotations

from pyspark.sql import types as T

# The declared raw event schema, in field order. Every field is nullable and
# the timestamp stays text until it is parsed.
RAW_EVENT_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.StringType(), True),
        T.StructField("user_id", T.StringType(), True),
        T.StructField("session_id", T.StringType(), True),
        T.StructField("event_type", T.StringType(), True),
        T.StructField("product_id", T.StringType(), True),
        T.StructField("category", T.StringType(), True),
        T.StructField("price", T.DoubleType(), True),
        T.StructField("event_timestamp", T.StringType(), True),
    ]
)
RAW_FIELDS = RAW_EVENT_SCHEMA.fieldNames()

# The event types a clean event may carry; matching is exact (case and white space).
VALID_EVENT_TYPES = ("view", "add_to_cart", "remove_from_cart", "purchase")

# Funnel stages counted per session, in funnel order.
FUNNEL_STAGES = (
    ("view_sessions", "view"),
    ("cart_sessions", "add_to_cart"),
    ("purchase_sessions", "purchase"),
)

PURCHASE = "purchase"
EVENT_KEY = "event_id"
PARTITION_COLUMNS = ("year", "month", "day")
DATE_COLUMNS = ("event_date", "year", "month", "day")

# Columns of the warehouse fact table, in order.
WAREHOUSE_COLUMNS = (
    "event_id",
    "user_id",
    "session_id",
    "event_type",
    "product_id",
    "category",
    "price",
    "event_timestamp",
    "event_date",
    "year",
    "month",
    "day",
)

# Quality checks: raw columns whose null share is reported, and clean columns
# that must hold no nulls for a batch to pass.
RAW_NULL_CHECK_COLUMNS = ("user_id", "event_timestamp", "price", "product_id")
CLEAN_NULL_CHECK_COLUMNS = ("user_id", "event_timestamp", "price")
MAX_DROPPED_SHARE = 0.25

# Sessions: a new session starts after more than this many seconds of inactivity.
SESSION_GAP_SECONDS = 1800
