"""Merges of a source into a target table, expressed as joins.

Each merge returns the target as it stands afterwards, as a lazy DataFrame the
caller publishes as a new snapshot. Keys compare with SQL equality, so a NULL
in any key column never matches and such source rows are always inserted.

Modes of a tracked table (one with ``current_flag``, ``start_date`` and
``end_date``); "close" sets the flag false and the end date to ``as_of``:

========================  ===============  ===============  =================  ===========
Target row                FULL             INCREMENTAL      BULK               TYPE2
========================  ===============  ===============  =================  ===========
current, source equal     keep             keep             close              keep
current, source differs   overwrite+close  overwrite+close  close (old vals)   close, add
closed, source differs    overwrite+close  keep             keep               keep
no target row for key     insert           insert           insert             insert
========================  ===============  ===============  =================  ===========

Type 2 also adds the source row when every target row of the key is closed.
APPEND adds every source row and changes nothing.

Rows with a NULL key are set aside before every join, so they never gather in
one partition. Spark picks each join from the sizes it knows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedhouse.functions.compare import differs, keys_equal
from feedhouse.functions.tracking import TRACKING_COLUMNS, stamp_new

MODES = ("FULL", "INCREMENTAL", "BULK", "APPEND", "TYPE2")
# What a merge did to a row (``insert``, ``overwrite``, ``close``, or NULL), and the columns whose values it replaced.
OPERATION, REPLACED = "_operation", "_replaced"
# Which of several loads a source row belongs to: a struct of the load's time (``at``) and name, in the order of the loads.
TURN = "_turn"
# Places that hashes of keys are dealt to when a table's rows are told apart by whether a source may match them.
KEY_PLACES = 1 << 26


class MergeConflict(ValueError):
    """Several source rows match one target row."""


def _src(name: str) -> str:
    return f"_src_{name}"


def _aliased_source(source: DataFrame) -> DataFrame:
    return source.select([F.col(c).alias(_src(c)) for c in source.columns]).withColumn("_src_hit", F.lit(True))


def _join_cond(target: DataFrame, src: DataFrame, keys: Sequence[str]) -> Column:
    return keys_equal([target[k] for k in keys], [src[_src(k)] for k in keys])


def _by_key(df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Rows whose keys are all set, and the others, which never match."""
    known = F.lit(True)
    for k in keys:
        known = known & F.col(k).isNotNull()
    return df.where(known), df.where(~known)


def split_matchable(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Rows of the target that ``source`` may match, and those whose key it certainly lacks.

    Every task gets one bit for each place that a hash of a source key falls on, so a merge need not shuffle the second
    kind. ``source`` has the target's types.
    """
    place = F.pmod(F.xxhash64(*keys), F.lit(KEY_PLACES))
    word, bit = F.shiftright(place, 6).alias("_word"), (place % 64).cast("int")
    taken = source.select(word, F.call_function("shiftleft", F.lit(1).cast("long"), bit).alias("_bit")).groupBy("_word").agg(F.bit_or("_bit").alias("_bits"))
    told = target.withColumn("_word", word).join(F.broadcast(taken), "_word", "left")
    may_match = F.getbit(F.coalesce("_bits", F.lit(0).cast("long")), bit) == 1
    return told.where(may_match).select(*target.columns), told.where(~may_match).select(*target.columns)


def _value_columns(target: DataFrame, keys: Sequence[str]) -> list[str]:
    lower = {k.lower() for k in keys}
    return [c for c in target.columns if c.lower() not in lower and c not in TRACKING_COLUMNS]


def _key_flags(target: DataFrame, src: DataFrame, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """Per matched source key: any current row, any current row that differs."""
    m = target.join(src, _join_cond(target, src, keys), "inner")
    cur = F.coalesce(m["current_flag"], F.lit(False)) if "current_flag" in target.columns else F.lit(True)
    diff = differs([m[c] for c in values], [m[_src(c)] for c in values])
    return m.groupBy(*[m[_src(k)].alias(k) for k in keys]).agg(
        F.max(cur).alias("_any_current"),
        F.max(cur & diff).alias("_any_current_diff"),
    )


def upsert(target: DataFrame, source: DataFrame, keys: Sequence[str], *, collapse_repeats: bool = True) -> DataFrame:
    """Type 1 upsert: matched target rows take every source value, the rest are inserted.

    Nothing is deleted. Different source rows matching one target row raise
    :class:`MergeConflict`, as a standard SQL ``MERGE`` does. With
    ``collapse_repeats``, exact repeated source rows count as one when they
    match a target row, so a second run over the same input changes nothing;
    without it they conflict too. Unmatched source rows are all inserted,
    repeats included.
    """
    source = source.select(*target.columns)
    keyed, unkeyed = _by_key(source, keys)
    held, aside = _by_key(target, keys)
    matching = keyed.dropDuplicates() if collapse_repeats else keyed
    repeated = matching.groupBy(*keys).count().where("count > 1").drop("count")
    if not held.select(*keys).join(repeated, list(keys), "left_semi").isEmpty():
        raise MergeConflict("several source rows match one target row")
    src = _aliased_source(matching)
    joined = held.join(src, _join_cond(held, src, keys), "left")
    hit = joined["_src_hit"].isNotNull()
    updated = joined.select([F.when(hit, joined[_src(c)]).otherwise(joined[c]).alias(c) for c in target.columns])
    inserts = keyed.join(held.select(*keys), list(keys), "left_anti").select(*target.columns)
    return updated.unionByName(aside).unionByName(inserts).unionByName(unkeyed)


def merge_tracked(target: DataFrame, source: DataFrame, keys: Sequence[str], mode: str, as_of: Column) -> DataFrame:
    """Merge one-row-per-key ``source`` into the tracked ``target`` by load mode.

    ``source`` may lack some columns of the target: these keep their values in
    matched rows and are NULL in inserted ones.
    """
    mode = mode.upper()
    if mode not in MODES:
        raise ValueError(f"unknown load mode {mode}")
    if mode == "TYPE2":
        return merge_scd2(target, source, keys, as_of)
    return marked_merge(target, source, keys, mode, as_of).select(*target.columns)


def marked_merge(target: DataFrame, source: DataFrame, keys: Sequence[str], mode: str, as_of: Column) -> DataFrame:
    """The merge of every mode but TYPE2, with ``OPERATION`` and ``REPLACED`` telling what it did to each row."""
    plain = [c for c in target.columns if c not in TRACKING_COLUMNS]
    given = [c for c in plain if c in source.columns]
    source = source.select(*given)
    as_of = as_of.cast("timestamp_ntz")
    nothing = F.array().cast("array<string>")
    inserted = {OPERATION: F.lit("insert"), REPLACED: nothing}
    untouched = {OPERATION: F.lit(None).cast("string"), REPLACED: nothing}
    out = [*target.columns, OPERATION, REPLACED]
    if mode == "APPEND":
        new = stamp_new(source, as_of).withColumns(inserted)
        return target.withColumns(untouched).unionByName(new, allowMissingColumns=True).select(*out)
    # With key columns only nothing can differ, so only new keys go in.
    values = [c for c in _value_columns(target, keys) if c in given]
    keyed, unkeyed = _by_key(source, keys)
    held, aside = _by_key(target, keys)
    src = _aliased_source(keyed)
    joined = held.join(src, _join_cond(held, src, keys), "left")
    hit = joined["_src_hit"].isNotNull()
    current = F.coalesce(joined["current_flag"], F.lit(False))
    diff = differs([joined[c] for c in values], [joined[_src(c)] for c in values])
    if mode == "FULL":
        overwrite = hit & diff
        close = overwrite
    elif mode == "INCREMENTAL":
        overwrite = hit & current & diff
        close = overwrite
    else:
        overwrite = F.lit(False)
        close = hit & current
    cols = []
    for c in target.columns:
        if c == "current_flag":
            cols.append(F.when(close, F.lit(False)).otherwise(joined[c]).alias(c))
        elif c == "end_date":
            cols.append(F.when(close, as_of).otherwise(joined[c]).alias(c))
        elif c in values:
            cols.append(F.when(overwrite, joined[_src(c)]).otherwise(joined[c]).alias(c))
        else:
            cols.append(joined[c])
    changed = F.array_compact(F.array(*[F.when(overwrite & ~joined[c].eqNullSafe(joined[_src(c)]), F.lit(c.lower())) for c in values]))
    cols.append(F.when(overwrite, "overwrite").when(close, "close").alias(OPERATION))
    cols.append((changed if values else nothing).alias(REPLACED))
    new = stamp_new(keyed.join(held.select(*keys), list(keys), "left_anti").unionByName(unkeyed), as_of)
    kept = joined.select(cols).unionByName(aside.withColumns(untouched))
    return kept.unionByName(new.withColumns(inserted), allowMissingColumns=True).select(*out)


def merge_in_turn(target: DataFrame, source: DataFrame, keys: Sequence[str], mode: str) -> DataFrame:
    """The table after several loads were merged one after another, each as :func:`marked_merge` does it, in one pass.

    ``source`` has one row per key and load, and tells the load in ``TURN``. ``OPERATION`` is NULL in rows that no load
    changed.
    """
    given = [c for c in target.columns if c not in TRACKING_COLUMNS and c in source.columns]
    values = [c for c in _value_columns(target, keys) if c in given]
    keyed, unkeyed = _by_key(source.select(*given, TURN), keys)
    held, aside = _by_key(target, keys)
    loads = keyed.groupBy(*keys).agg(F.sort_array(F.collect_list(F.struct(TURN, *values))).alias("_loads"))

    def state(row: Column | DataFrame, changed: bool, current: Column, end: Column) -> Column:
        return F.struct(F.lit(changed).alias("changed"), current.alias("current_flag"), end.cast("timestamp_ntz").alias("end_date"),
                        *[row[c].alias(c) for c in values])

    def merged(row: Column, load: Column) -> Column:
        """A row after one more load; whatever changes a row also closes it."""
        current = F.coalesce(row["current_flag"], F.lit(False))
        diff = differs([row[c] for c in values], [load[c] for c in values])
        change = {"FULL": diff, "INCREMENTAL": current & diff, "BULK": current}[mode]
        return F.when(change, state(row if mode == "BULK" else load, True, F.lit(False), load[TURN]["at"])).otherwise(row)

    def after(rows: DataFrame, others: dict[str, Column]) -> DataFrame:
        """The table's columns, from the row's last state (``_after``), from ``others`` or as they are."""
        last = {c: F.col("_after")[c] for c in ("current_flag", "end_date", *values)} | others
        return rows.select(*[last.get(c, F.col(c) if c in rows.columns else F.lit(None)).cast(target.schema[c].dataType).alias(c) for c in target.columns],
                           last[OPERATION].alias(OPERATION))

    src = loads.select(*[F.col(k).alias(_src(k)) for k in keys], "_loads")
    joined = held.join(src, _join_cond(held, src, keys), "left")
    before = state(joined, False, joined["current_flag"], joined["end_date"])
    kept = joined.withColumn("_after", F.coalesce(F.aggregate("_loads", before, merged), before))
    first = F.col("_loads")[0]
    new = loads.join(held.select(*keys), list(keys), "left_anti").withColumn("_after", F.aggregate(
        F.slice("_loads", 2, F.size("_loads")), state(first, False, F.lit(True), F.lit(None)), merged))
    plain = stamp_new(unkeyed, F.col(TURN)["at"]).drop(TURN).withColumn(OPERATION, F.lit("insert"))
    return (after(kept, {OPERATION: F.when(F.col("_after")["changed"], "close" if mode == "BULK" else "overwrite")})
            .unionByName(aside.withColumn(OPERATION, F.lit(None).cast("string")))
            .unionByName(after(new, {"start_date": first[TURN]["at"], OPERATION: F.lit("insert")}))
            .unionByName(plain, allowMissingColumns=True))


def inserted_in_turn(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """How many rows each load of :func:`merge_in_turn` inserts, by the load's ``name``; loads without any are absent."""
    keyed, unkeyed = _by_key(source, keys)
    held, _ = _by_key(target, keys)
    first = keyed.groupBy(*keys).agg(F.min(TURN).alias(TURN)).join(held.select(*keys), list(keys), "left_anti")
    return first.select(TURN).unionByName(unkeyed.select(TURN)).groupBy(F.col(TURN)["name"].alias("name")).count()


def merge_scd2(target: DataFrame, source: DataFrame, keys: Sequence[str], as_of: Column) -> DataFrame:
    """True Type 2 merge: close each changed current version and add the new one.

    Closed rows never change. A source key is added as current when it is
    NULL, has no current target row, or some current row of it differs.
    """
    plain = [c for c in target.columns if c not in TRACKING_COLUMNS and c in source.columns]
    source = source.select(*plain)
    as_of = as_of.cast("timestamp_ntz")
    values = [c for c in _value_columns(target, keys) if c in plain]
    keyed, unkeyed = _by_key(source, keys)
    held, aside = _by_key(target, keys)
    src = _aliased_source(keyed)
    joined = held.join(src, _join_cond(held, src, keys), "left")
    hit = joined["_src_hit"].isNotNull()
    current = F.coalesce(joined["current_flag"], F.lit(False))
    close = hit & current & differs([joined[c] for c in values], [joined[_src(c)] for c in values])
    cols = []
    for c in target.columns:
        if c == "current_flag":
            cols.append(F.when(close, F.lit(False)).otherwise(joined[c]).alias(c))
        elif c == "end_date":
            cols.append(F.when(close, as_of).otherwise(joined[c]).alias(c))
        else:
            cols.append(joined[c])
    flags = _key_flags(held, src, keys, values)
    rule = F.coalesce(~F.col("_any_current") | F.col("_any_current_diff"), F.lit(True))
    new = keyed.join(flags, list(keys), "left").where(rule).select(*source.columns).unionByName(unkeyed)
    kept = joined.select(cols).unionByName(aside)
    return kept.unionByName(stamp_new(new, as_of), allowMissingColumns=True).select(*target.columns)
