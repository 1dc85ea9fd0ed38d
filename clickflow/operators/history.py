"""Every version of each event, with the time span for which it was the current one."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickflow.model import EVENT_KEY, RAW_FIELDS


def version_history(valid: DataFrame) -> DataFrame:
    """One row per event_id and version, with ``known_from`` and ``known_until``.

    ``valid`` holds usable rows with their ``landed_at``. The copy that landed
    last stands; of several that landed at the same time, the greatest. A copy
    equal to the standing version adds nothing, a return to earlier content
    does. ``known_until`` is null for the version that stands now.

    Copies are first reduced to one per key and landing time, before the
    shuffle as far as possible. So the rows of one key, rows without an id
    included, are at most as many as there are landing times.
    """
    content = F.struct(*[c for c in RAW_FIELDS if c != EVENT_KEY])
    copies = valid.groupBy(EVENT_KEY, F.col("landed_at").alias("known_from")).agg(F.max(content).alias("content"))
    in_order = Window.partitionBy(EVENT_KEY).orderBy("known_from")
    # A struct that is null equals none that is made of columns, so the first copy stays.
    changed = copies.withColumn("before", F.lag("content").over(in_order)).where(~F.col("content").eqNullSafe(F.col("before")))
    spans = changed.withColumn("known_until", F.lead("known_from").over(in_order))
    return spans.select(EVENT_KEY, "content.*", "known_from", "known_until")
