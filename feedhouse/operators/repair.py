"""Repairing a tracked table whose versions overlap, repeat or leave gaps.

Repeated loads close rows without opening new ones, or add the same version again. The repaired table has one unbroken
chain of versions per key, the last of them current, and repairing it again changes nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedhouse.functions.compare import differs
from feedhouse.functions.tracking import is_current
from feedhouse.operators.dedup import one_row_per_key


def repair_versions(table: DataFrame, key: str, values: Sequence[str]) -> DataFrame:
    """One chain of versions per key; rows without a key are left out.

    Of rows that start at the same time one survives: current before closed, then the latest end (none is latest), then
    the smallest values. Neighbours with equal values become one version, which ends where the next one starts. Survivors
    are chosen on the map side, so only a key's distinct start times meet in one task.
    """
    order = [is_current().desc(), F.col("end_date").desc_nulls_first(), *[F.col(v).asc_nulls_first() for v in values]]
    started = F.struct(F.col("start_date").isNotNull(), F.coalesce("start_date", F.lit("1970-01-01").cast(T.TimestampNTZType())))
    keyed = table.where(F.col(key).isNotNull()).withColumn("_started", started)
    survivors = one_row_per_key(keyed, [key, "_started"], order)
    in_time = Window.partitionBy(key).orderBy("_started")
    before = F.lag(F.struct(*values)).over(in_time)
    changed = survivors.withColumn("_before", before).where(
        F.col("_before").isNull() | differs([F.col(v) for v in values], [F.col(f"_before.{v}") for v in values]))
    return changed.withColumn("_next", F.lead("start_date").over(in_time)).select(
        key, *values, F.col("_next").isNull().alias("current_flag"), "start_date", F.col("_next").alias("end_date"))


# Reference SQL (DuckDB) for the repaired customer table.
REPAIRED_CUSTOMERS_SQL = """
WITH one AS (
  SELECT * FROM raw_customers WHERE c_custkey IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY c_custkey, start_date ORDER BY current_flag DESC, end_date DESC NULLS FIRST,
    c_name NULLS FIRST, c_address NULLS FIRST, c_nationkey NULLS FIRST, c_phone NULLS FIRST, c_acctbal NULLS FIRST,
    c_mktsegment NULLS FIRST, c_comment NULLS FIRST) = 1),
marked AS (
  SELECT *, row(c_name, c_address, c_nationkey, c_phone, c_acctbal, c_mktsegment, c_comment) AS v,
         lag(v) OVER w AS before, row_number() OVER w AS n
  FROM one WINDOW w AS (PARTITION BY c_custkey ORDER BY start_date NULLS FIRST)),
kept AS (SELECT * FROM marked WHERE n = 1 OR v IS DISTINCT FROM before)
SELECT c_custkey, c_name, c_address, c_nationkey, c_phone, c_acctbal, c_mktsegment, c_comment,
       lead(n) OVER w IS NULL AS current_flag, start_date, lead(start_date) OVER w AS end_date
FROM kept WINDOW w AS (PARTITION BY c_custkey ORDER BY start_date NULLS FIRST)
"""
