"""Type 2 history from an ordered sequence of change units, in one pass.

Applying units one after another through the Type 2 merge gives the same table
as this computation, which needs no loop and no per-unit rewrite:

* each unit keeps one row per key (the survivor), and NULL-key rows all;
* after a key's first unit, every current row of the key holds the survivor
  of the key's latest unit, so a later unit changes the key exactly when its
  survivor differs from the key's previous survivor (a ``lag`` per key);
* at the key's first unit it changes when the key has no current row or some
  current row differs from the survivor;
* a changed unit adds its survivor as a new version starting at the unit's
  ``as_of`` (its latest change time); each version, and each initial current
  row, is closed by the next change of its key.

Work grows with the data: survivors are chosen with a per-key limit applied on
the map side, then one shuffle by key orders each key's few surviving units.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedhouse.functions.compare import differs
from feedhouse.functions.tracking import TRACKING_COLUMNS
from feedhouse.operators.dedup import all_keys_present, one_row_per_key
from feedhouse.runtime import shared_scratch


def unit_times(changes: DataFrame, unit: str, time: str) -> DataFrame:
    """Each unit with its ``as_of``: the latest change time within it."""
    return changes.groupBy(unit).agg(F.max(time).cast(T.TimestampNTZType()).alias("_as_of"))


def unit_survivors(changes: DataFrame, unit: str, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per (unit, key) under ``order``; rows with a NULL key all kept."""
    present = all_keys_present(keys)
    keyed = one_row_per_key(changes.where(present), [unit, *keys], order)
    return keyed.unionByName(changes.where(~present))


def _classified(initial: DataFrame, changes: DataFrame, keys: Sequence[str], values: Sequence[str], unit: str,
                time: str, order: Sequence[Column]) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Survivors with change flags, NULL-key survivors, and per-key first-unit facts."""
    times = unit_times(changes, unit, time)
    kept = unit_survivors(changes, unit, keys, order).join(times, unit, "inner")
    present = all_keys_present(keys)
    keyed, nullkey = kept.where(present), kept.where(~present)

    by_key = Window.partitionBy(*keys).orderBy(unit)
    prev = F.lag(F.struct(*values)).over(by_key)
    keyed = keyed.withColumn("_first", F.row_number().over(by_key) == 1).withColumn("_prev", prev)

    first = keyed.where("_first").select(*keys, *[F.col(v).alias(f"_s1_{v}") for v in values])
    cur = initial.where(F.col("current_flag") & present)
    m = cur.join(first, list(keys), "inner")
    init_flags = m.groupBy(*keys).agg(
        F.lit(True).alias("_has_current"),
        F.max(differs([F.col(v) for v in values], [F.col(f"_s1_{v}") for v in values])).alias("_init_diff"),
    )
    keyed = keyed.join(init_flags, list(keys), "left").withColumns(
        {
            "_has_current": F.coalesce(F.col("_has_current"), F.lit(False)),
            "_init_diff": F.coalesce(F.col("_init_diff"), F.lit(False)),
        }
    )
    later_diff = differs([F.col(v) for v in values], [F.col("_prev")[v] for v in values])
    keyed = keyed.withColumns(
        {
            "_new_key": F.col("_first") & ~F.col("_has_current"),
            "_changed": F.when(F.col("_first"), F.col("_has_current") & F.col("_init_diff")).otherwise(later_diff),
        }
    ).withColumn("_adds", F.col("_new_key") | F.col("_changed"))
    following = by_key.rowsBetween(1, Window.unboundedFollowing)
    keyed = keyed.withColumn("_next_close", F.first(F.when(F.col("_adds"), F.struct("_as_of", F.col(unit).alias("unit"))), True).over(following))
    # Several branches read the classified survivors; write them once to the shared
    # checkpoint folder so the change table is deduplicated and sorted only once.
    shared_scratch(keyed.sparkSession)
    keyed = keyed.checkpoint(eager=True)
    return keyed, nullkey, init_flags


# The units between which a version was current: NULL for a version held before the first, and for one that still is.
FROM_UNIT, TO_UNIT = "_from_unit", "_to_unit"
# The end date that a version had while it was current.
OPEN_END = "_open_end"


def replay_type2(initial: DataFrame, changes: DataFrame, keys: Sequence[str], unit: str, time: str,
                 order: Sequence[Column]) -> DataFrame:
    """The tracked table after applying every unit of ``changes`` in ascending ``unit`` order."""
    return versions_by_unit(initial, changes, keys, unit, time, order).select(*initial.columns)


def versions_by_unit(initial: DataFrame, changes: DataFrame, keys: Sequence[str], unit: str, time: str,
                     order: Sequence[Column]) -> DataFrame:
    """The tracked table after every unit, each row with the unit that added it and the one that closed it.

    The table right after a unit has as current rows those with no or an earlier ``FROM_UNIT`` (or the unit itself), and
    no or a later ``TO_UNIT``, that were current at the start or added since (:func:`table_after` gives it whole).
    """
    plain = [c for c in initial.columns if c not in TRACKING_COLUMNS]
    values = [c for c in plain if c not in keys]
    keyed, nullkey, _ = _classified(initial, changes, keys, values, unit, time, order)
    none = F.lit(None).cast(changes.schema[unit].dataType)

    added = keyed.where("_adds").select(
        *plain,
        F.col("_next_close").isNull().alias("current_flag"),
        F.col("_as_of").alias("start_date"),
        F.col("_next_close._as_of").alias("end_date"),
        F.col(unit).alias(FROM_UNIT),
        F.col("_next_close.unit").alias(TO_UNIT),
        F.lit(None).cast(T.TimestampNTZType()).alias(OPEN_END),
    )
    inserted_null = nullkey.select(
        *plain,
        F.lit(True).alias("current_flag"),
        F.col("_as_of").alias("start_date"),
        F.lit(None).cast(T.TimestampNTZType()).alias("end_date"),
        F.col(unit).alias(FROM_UNIT),
        none.alias(TO_UNIT),
        F.lit(None).cast(T.TimestampNTZType()).alias(OPEN_END),
    )

    # Per key: first survivor, its unit, and the key's next change after the first unit.
    first = keyed.where("_first").select(
        *keys,
        *[F.col(v).alias(f"_s1_{v}") for v in values],
        F.struct("_as_of", F.col(unit).alias("unit")).alias("_unit1"),
        F.col("_next_close").alias("_close_after_first"),
    )
    j = initial.join(first, list(keys), "left")
    matched = F.col("_unit1").isNotNull() & F.coalesce(F.col("current_flag"), F.lit(False))
    row_diff = differs([F.col(v) for v in values], [F.col(f"_s1_{v}") for v in values])
    close_at = F.when(matched & row_diff, F.col("_unit1")).when(matched, F.col("_close_after_first"))
    kept_initial = j.withColumn("_close", close_at).select(
        *plain,
        F.when(F.col("_close").isNotNull(), F.lit(False)).otherwise(F.col("current_flag")).alias("current_flag"),
        F.col("start_date"),
        F.coalesce(F.col("_close._as_of"), F.col("end_date")).alias("end_date"),
        none.alias(FROM_UNIT),
        F.col("_close.unit").alias(TO_UNIT),
        F.col("end_date").alias(OPEN_END),
    )
    return kept_initial.unionByName(added).unionByName(inserted_null)


def table_after(versions: DataFrame, unit: int) -> DataFrame:
    """The tracked table right after one unit, from the rows of :func:`versions_by_unit`."""
    still_open = F.coalesce(F.col(TO_UNIT) > unit, F.lit(False))
    return versions.where(F.col(FROM_UNIT).isNull() | (F.col(FROM_UNIT) <= unit)).withColumns({
        "current_flag": F.col("current_flag") | still_open,
        "end_date": F.when(still_open, F.col(OPEN_END)).otherwise(F.col("end_date")),
    }).drop(FROM_UNIT, TO_UNIT, OPEN_END)


def change_summary(initial: DataFrame, changes: DataFrame, keys: Sequence[str], unit: str, time: str,
                   order: Sequence[Column]) -> DataFrame:
    """Per unit: rows arrived, kept, NULL keys, new keys, changed, unchanged, and late rows."""
    plain = [c for c in initial.columns if c not in TRACKING_COLUMNS]
    values = [c for c in plain if c not in keys]
    keyed, nullkey, _ = _classified(initial, changes, keys, values, unit, time, order)

    per_unit_keyed = keyed.groupBy(unit).agg(
        F.count(F.lit(1)).alias("_kept_keyed"),
        F.count(F.when(F.col("_new_key"), 1)).alias("new_keys"),
        F.count(F.when(F.col("_changed"), 1)).alias("changed"),
        F.count(F.when(~F.col("_new_key") & ~F.col("_changed"), 1)).alias("unchanged"),
    )
    per_unit_null = nullkey.groupBy(unit).agg(F.count(F.lit(1)).alias("null_keys"))
    arrived = changes.groupBy(unit).agg(F.count(F.lit(1)).alias("source_rows"), F.max(time).alias("_max_time"))
    earlier = Window.orderBy(unit).rowsBetween(Window.unboundedPreceding, -1)
    bounds = arrived.withColumn("_prior_max", F.max("_max_time").over(earlier)).select(unit, "_prior_max")
    late = (
        changes.select(unit, time)
        .join(bounds, unit, "inner")
        .groupBy(unit)
        .agg(F.count(F.when(F.col(time) < F.col("_prior_max"), 1)).alias("late_rows"))
    )
    out = (
        arrived.join(per_unit_keyed, unit, "left")
        .join(per_unit_null, unit, "left")
        .join(late, unit, "left")
        .fillna(0, subset=["_kept_keyed", "new_keys", "changed", "unchanged", "null_keys", "late_rows"])
    )
    return out.select(
        F.col(unit).cast(T.LongType()).alias(unit),
        F.col("source_rows").cast(T.LongType()),
        (F.col("_kept_keyed") + F.col("null_keys")).cast(T.LongType()).alias("kept_rows"),
        F.col("null_keys").cast(T.LongType()),
        F.col("new_keys").cast(T.LongType()),
        F.col("changed").cast(T.LongType()),
        F.col("unchanged").cast(T.LongType()),
        F.col("late_rows").cast(T.LongType()),
    )
