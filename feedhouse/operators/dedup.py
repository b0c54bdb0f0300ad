"""Keep one row per key.

Rows with a NULL in any key column never match anything, so they all survive.
The survivor of each key is the first row under the caller's order; Spark
limits each key to one row on the map side before the shuffle, so a key that
holds a large share of the rows does not overload one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def all_keys_present(keys: Sequence[str]) -> Column:
    return reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])


def one_row_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per non-NULL key, first under ``order``; NULL-key rows all kept."""
    if not keys:
        return df
    present = all_keys_present(keys)
    w = Window.partitionBy(*keys).orderBy(*order)
    kept = df.where(present).withColumn("_rank", F.row_number().over(w)).where("_rank = 1").drop("_rank")
    return kept.unionByName(df.where(~present))


def survivor_order(latest: Sequence[str], rest: Sequence[str], greatest: Sequence[str] = ()) -> list[Column]:
    """Latest first on ``latest``, then greatest on ``greatest``, then smallest on ``rest`` (NULLs first)."""
    return (
        [F.col(c).desc_nulls_last() for c in latest]
        + [F.col(c).desc_nulls_last() for c in greatest]
        + [F.col(c).asc_nulls_first() for c in rest]
    )
