"""Set columns on the rows that match a predicate, as one projection."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def update_where(df: DataFrame, predicate: Column, values: Mapping[str, Column]) -> DataFrame:
    """Rows where ``predicate`` holds take ``values``; a NULL predicate leaves a row unchanged."""
    types = dict(df.dtypes)
    unknown = set(values) - set(types)
    if unknown:
        raise KeyError(f"no such columns: {sorted(unknown)}")
    return df.select(
        [
            F.when(predicate, values[c].cast(types[c])).otherwise(F.col(c)).alias(c) if c in values else F.col(c)
            for c in df.columns
        ]
    )


def deactivate_feeds_sql(feed_ids: tuple[int, ...] = (13, 14)) -> str:
    """Reference SQL (DuckDB): chosen feeds deactivated, stamped with the table's latest update time."""
    ids = ", ".join(str(i) for i in feed_ids)
    return f"""
SELECT feed_id, feed_name, source_path, destination, stage_name, file_format, warehouse, cron_expression,
       schedule_timezone, load_type, unique_keys,
       CASE WHEN feed_id IN ({ids}) THEN false ELSE is_active END AS is_active, created_at,
       CASE WHEN feed_id IN ({ids}) THEN (SELECT max(updated_at) FROM feed_headers) ELSE updated_at END AS updated_at
FROM feed_headers
"""
