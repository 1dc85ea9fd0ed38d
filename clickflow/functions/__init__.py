"""Column expressions shared by the operators (all JVM-side, no UDFs)."""

from clickflow.functions.measures import cents, money_sum, rate_of_counts
from clickflow.functions.timestamps import parse_iso_timestamp, utc_date, whole_seconds
from clickflow.functions.keys import decode_object_key

__all__ = [
    "cents",
    "money_sum",
    "rate_of_counts",
    "parse_iso_timestamp",
    "utc_date",
    "whole_seconds",
    "decode_object_key",
]
