"""Surrogate keys: consecutive integer ids in a stated order, without a global window.

Rows are range-partitioned and sorted on the order, and the sorted result is
checkpointed so every later read sees the same partitions. Each row's id is
the start, plus the number of rows in all earlier partitions, plus its
position within its own partition. Only one count per partition reaches the
driver's plan as a broadcast table, bounded by the number of partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedhouse.runtime import shared_scratch

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row's index in its low 33 bits


def assign_surrogate_keys(df: DataFrame, order: Sequence[Column], start: int = 1, id_col: str = "row_id",
                          partitions: int | None = None) -> DataFrame:
    """``df`` with ``id_col`` numbering its rows start, start+1, ... under ``order``."""
    spark = df.sparkSession
    shared_scratch(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    tagged = ranged.withColumn("_mono", F.monotonically_increasing_id()).checkpoint(eager=True)
    tagged = tagged.withColumns(
        {
            "_part": F.shiftright("_mono", _LOCAL_BITS),
            "_local": F.col("_mono").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1)),
        }
    )
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    out = tagged.join(F.broadcast(offsets), "_part", "inner")
    ids = (F.lit(start) + F.col("_offset") + F.col("_local")).cast(T.LongType()).alias(id_col)
    return out.select(ids, *df.columns)


def next_id(df: DataFrame, id_col: str) -> int:
    """One more than the largest id already issued, or 1 for an empty table."""
    top = df.agg(F.max(id_col)).first()[0]
    return 1 if top is None else int(top) + 1


def surrogate_keys_sql(table: str, columns: Sequence[str], start: int = 1) -> str:
    """Reference SQL (DuckDB): ids from ``start`` over every column ascending, NULLs first."""
    order = ", ".join(f"{c} ASC NULLS FIRST" for c in columns)
    return f"SELECT CAST(row_number() OVER (ORDER BY {order}) + {start - 1} AS BIGINT) AS row_id, * FROM {table}"
