"""Tracking columns of a history-keeping table and validity predicates over them.

Every tracked table ends with ``current_flag`` (the row is the live version),
``start_date`` (when the version was loaded) and ``end_date`` (when it was
closed). A closed row has ``current_flag`` false and an end date.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TRACKING_COLUMNS = ("current_flag", "start_date", "end_date")

TRACKING_FIELDS = (
    T.StructField("current_flag", T.BooleanType()),
    T.StructField("start_date", T.TimestampNTZType()),
    T.StructField("end_date", T.TimestampNTZType()),
)


def ts_literal(value: dt.datetime | str | None) -> Column:
    """A ``timestamp_ntz`` literal for a load time given as a datetime or ISO text."""
    if value is None:
        return F.lit(None).cast(T.TimestampNTZType())
    if isinstance(value, str):
        return F.lit(value).cast(T.TimestampNTZType())
    return F.lit(value.replace(tzinfo=None)).cast(T.TimestampNTZType())


def is_current(prefix: str = "") -> Column:
    """Rows flagged as current; a NULL flag does not count as set."""
    return F.coalesce(F.col(f"{prefix}current_flag"), F.lit(False))


def valid_at(at: Column, prefix: str = "") -> Column:
    """Rows whose tracked interval contains ``at``.

    A row is valid when its start is NULL or at most ``at`` and its end is NULL
    or later than ``at``. A closed row without an end date is never valid.
    """
    start = F.col(f"{prefix}start_date")
    end = F.col(f"{prefix}end_date")
    flag = F.col(f"{prefix}current_flag")
    never = (flag == F.lit(False)) & end.isNull()
    return (start.isNull() | (start <= at)) & (end.isNull() | (end > at)) & ~F.coalesce(never, F.lit(False))


def current_rows(df: DataFrame) -> DataFrame:
    """The live rows of a tracked table, without the tracking columns."""
    return df.where(F.col("current_flag")).drop(*TRACKING_COLUMNS)


def rows_valid_at(df: DataFrame, at: dt.datetime | str) -> DataFrame:
    """The rows of a tracked table valid at a moment, without the tracking columns."""
    return df.where(valid_at(ts_literal(at))).drop(*TRACKING_COLUMNS)


def with_missing_tracking(df: DataFrame) -> DataFrame:
    """Add whichever tracking columns are missing: the flag TRUE and both dates NULL."""
    have = {c.lower() for c in df.columns}
    defaults = {
        "current_flag": F.lit(True),
        "start_date": F.lit(None).cast(T.TimestampNTZType()),
        "end_date": F.lit(None).cast(T.TimestampNTZType()),
    }
    missing = {k: v for k, v in defaults.items() if k not in have}
    return df.withColumns(missing) if missing else df


def stamp_new(df: DataFrame, as_of: Column) -> DataFrame:
    """Mark rows as newly loaded current versions as of ``as_of``."""
    return df.withColumns(
        {
            "current_flag": F.lit(True),
            "start_date": as_of.cast(T.TimestampNTZType()),
            "end_date": F.lit(None).cast(T.TimestampNTZType()),
        }
    )
