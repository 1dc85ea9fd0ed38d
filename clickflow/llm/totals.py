"""Sums over all rows of a table, computed in numpy where the rows are."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def add_up(frame: DataFrame, measure: Callable[[pa.RecordBatch], np.ndarray], size: int, kind: str = "double") -> np.ndarray:
    """The sum of ``measure(batch)``, an array of ``size`` numbers, over all batches of the frame.

    Each task sends one partial sum for each number, whatever its rows; Spark adds them.
    ``kind`` is 'double' or 'long'.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum((measure(batch) for batch in batches if batch.num_rows), start=np.zeros(size, np.int64 if kind == "long" else float))
        place = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(total[place])], ["place", "value"])

    table = frame.mapInArrow(run, f"place long, value {kind}").groupBy("place").sum("value").toArrow()
    total = np.zeros(size, np.int64 if kind == "long" else float)
    total[table["place"].to_numpy()] = table["sum(value)"].to_numpy()
    return total
