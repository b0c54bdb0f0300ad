"""Checking the raw tables against the files that were delivered for them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedhouse.functions.tracking import is_current
from feedhouse.operators.dedup import all_keys_present
from feedhouse.plans.ingest import latest_per_key, resolve_keys
from feedhouse.sinks.warehouse import Warehouse
from feedhouse.sources.feeds import RAW_DESTINATIONS, Feed
from feedhouse.sources.landed import parse_feed

RECONCILIATION_SCHEMA = ("feed_id bigint, destination string, landed_keys bigint, held_equal bigint, "
                         "held_different bigint, closed_only bigint, missing bigint, null_key_rows bigint, "
                         "not_landed bigint")


def reconcile_feed(wh: Warehouse, landed: DataFrame, feed: Feed) -> DataFrame:
    """One row for a feed: how many delivered keys its table holds equal, holds differently, only closed, or lacks.

    Both sides meet once by key. Repeated table rows are dropped before that, so a key that was loaded over and over
    does not fill a task.
    """
    table = wh.read(feed.table)
    keys = resolve_keys(feed, table)
    delivered = latest_per_key(parse_feed(landed, feed).accepted, feed, table, keys)
    values = [c for c in delivered.columns if c not in keys]
    held = table.where(all_keys_present(keys)).select(*keys, *values, is_current().alias("_current")).distinct()
    side = [F.lit(True).alias("_landed"), F.struct(F.lit(0).alias("_"), *values).alias("_new")]
    new = delivered.where(all_keys_present(keys)).select(*keys, *side)
    old = held.select(*keys, "_current", F.struct(F.lit(0).alias("_"), *values).alias("_old"))
    by_key = new.join(old, keys, "full_outer").groupBy(*keys).agg(
        F.max(F.coalesce("_landed", F.lit(False))).alias("landed"),
        F.max(F.coalesce(F.col("_current") & F.col("_old").eqNullSafe(F.col("_new")), F.lit(False))).alias("equal"),
        F.max(F.coalesce("_current", F.lit(False))).alias("current"),
        F.max(F.col("_old").isNotNull()).alias("held"),
    )

    def keys_where(condition: str):
        return F.count(F.when(F.expr(condition), 1))

    counts = by_key.agg(
        keys_where("landed").alias("landed_keys"),
        keys_where("landed AND equal").alias("held_equal"),
        keys_where("landed AND current AND NOT equal").alias("held_different"),
        keys_where("landed AND held AND NOT current").alias("closed_only"),
        keys_where("landed AND NOT held").alias("missing"),
        keys_where("current AND NOT landed").alias("not_landed"),
    )
    keyless = delivered.where(~all_keys_present(keys)).agg(F.count(F.lit(1)).alias("null_key_rows"))
    return counts.join(F.broadcast(keyless), F.lit(True)).select(
        F.lit(feed.feed_id).cast(T.LongType()).alias("feed_id"), F.lit(feed.destination).alias("destination"),
        "landed_keys", "held_equal", "held_different", "closed_only", "missing", "null_key_rows", "not_landed")


def reconcile_raw_with_files(wh: Warehouse, landed: DataFrame, feeds: list[Feed]) -> DataFrame:
    """One row per active feed that merges by key into an existing raw table. Nothing is loaded."""
    merging = [f for f in feeds if f.active and f.load_mode in ("FULL", "INCREMENTAL", "BULK") and f.columns and f.keys
               and f.table in RAW_DESTINATIONS.values()]
    if not merging:
        return wh.spark.createDataFrame([], RECONCILIATION_SCHEMA)
    return reduce(DataFrame.unionByName, [reconcile_feed(wh, landed, f) for f in merging])
