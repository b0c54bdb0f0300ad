"""Text columns as NumPy arrays of bytes, and tables written to the shared scratch folder."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from feedhouse.runtime import new_run_folder

#: Bytes of text that a task turns into arrays at a time; a longer document is handled alone.
SLICE_BYTES = 2 << 20


class TextSlice(NamedTuple):
    """Rows ``first`` to ``last`` of a batch: their UTF-8 bytes joined, and where each row starts and ends."""

    first: int
    last: int
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def text_slices(column: pa.Array, size: int = SLICE_BYTES) -> Iterator[TextSlice]:
    """Cut a string column into runs of whole rows holding about ``size`` bytes; null reads as empty text."""
    if len(column) == 0:
        return
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    text = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(bounds, bounds[first] + size, side="right")) - 1
        last = min(max(last, first + 1), len(column))
        low = bounds[first]
        yield TextSlice(first, last, text[low : bounds[last]], bounds[first:last] - low, bounds[first + 1 : last + 1] - low)
        first = last


def long_text_windows(part: TextSlice, size: int, overlap: int) -> Iterator[tuple[TextSlice, int]]:
    """A slice as it is, or a single long document in windows of ``size`` bytes that each reach ``overlap`` bytes further.

    Also tells where each window starts in its document.
    """
    if part.last - part.first > 1 or len(part.data) <= size + overlap:
        yield part, 0
        return
    for at in range(0, len(part.data) - overlap, size):
        data = part.data[at : at + size + overlap]
        yield TextSlice(part.first, part.last, data, np.zeros(1, np.int64), np.array([len(data)])), at


def unused(name: str, columns: list[str]) -> str:
    """``name``, made longer until no column has it."""
    taken = {column.lower() for column in columns}
    while name.lower() in taken:
        name += "_"
    return name


def written(df: DataFrame, label: str) -> DataFrame:
    """Write a table to the session's shared folder and read it back: a cut lineage that outlives lost executors.

    Spark then also knows the table's true size when it picks a join.
    """
    spark: SparkSession = df.sparkSession
    path = new_run_folder(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
