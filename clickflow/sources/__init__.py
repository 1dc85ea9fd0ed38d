"""Readers: Parquet tables, raw JSON event lines and landing notices."""

from clickflow.sources.tables import read_table, declared_schema
from clickflow.sources.landing import (
    complete_object,
    observed_keys,
    parse_json_lines,
    read_json_events,
)
from clickflow.sources.notices import decoded_notices

__all__ = [
    "read_table",
    "declared_schema",
    "complete_object",
    "observed_keys",
    "parse_json_lines",
    "read_json_events",
    "decoded_notices",
]
