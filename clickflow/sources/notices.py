"""Storage notices: decoded object keys and their event kinds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.functions.keys import decode_object_key


def decoded_notices(notices: DataFrame) -> DataFrame:
    """Notices with the decoded key and flags for creations of event files.

    Adds ``source_file`` (decoded ``object_key``), ``is_created`` (the event
    name starts with ObjectCreated) and ``is_event_file`` (the decoded key is
    under ``raw/`` and ends with ``.json``, case-sensitive).
    """
    key = decode_object_key(F.col("object_key"))
    return notices.withColumns(
        {
            "source_file": key,
            "is_created": F.col("event_name").startswith("ObjectCreated"),
            "is_event_file": key.startswith("raw/") & key.endswith(".json"),
        }
    )
