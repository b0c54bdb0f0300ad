"""The true history of every keyed table, rebuilt from the files that were delivered for it.

Each file of a feed is a step in time. A key's record opens a new version when it differs from the one before, so the
history does not depend on load modes, on how often files were loaded, or on what the tables hold.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedhouse.functions.compare import differs
from feedhouse.operators.dedup import all_keys_present, one_row_per_key
from feedhouse.sinks.warehouse import Warehouse
from feedhouse.sources.feeds import Feed
from feedhouse.sources.landed import decoded, feed_files, parse_feed

VERSIONS_SCHEMA = ("feed_id bigint, key_values array<string>, version bigint, valid_from timestamp_ntz, valid_to timestamp_ntz, "
                   "file_id bigint, changed_columns array<string>")
KEYED_MODES = ("FULL", "INCREMENTAL", "BULK")


def first_deliveries(landed: DataFrame, feed: Feed) -> DataFrame:
    """The feed's files without those whose bytes repeat an earlier readable one."""
    files = feed_files(landed, feed)
    readable = decoded(files.withColumn("_digest", F.sha2("content", 256))).where("NOT file_rejected")
    first = readable.groupBy("length", "_digest").agg(F.min(F.struct("landed_at", "path", "file_id")).alias("first"))
    return files.join(first.select(F.col("first.file_id").alias("file_id")), "file_id", "left_semi").select(*files.columns)


def versions_from_files(accepted: DataFrame, feed: Feed) -> DataFrame:
    """Every version of every key: the mapped columns, ``version``, tracking columns, ``file_id`` and ``changed_columns``.

    Of a file's records with one key, the one with the smallest other values counts. Records without a key are left out.
    """
    keys, columns = list(feed.keys), [c.name for c in feed.columns]
    values = [c for c in columns if c not in keys]
    records = one_row_per_key(accepted.where(all_keys_present(keys)), ["file_id", *keys], [F.asc_nulls_first(c) for c in values] or [F.lit(0)])
    by_time = Window.partitionBy(*keys).orderBy("landed_at", "path", "file_id")
    # A struct with a constant, so that it is never NULL where there is an earlier record.
    before = F.lag(F.struct(F.lit(0).alias("_"), *values)).over(by_time)
    steps = records.withColumn("_before", before)
    steps = steps.where(F.col("_before").isNull() | differs([F.col(v) for v in values], [F.col("_before")[v] for v in values]))
    changed = F.array_compact(F.array(*[F.when(~F.col(v).eqNullSafe(F.col("_before")[v]), F.lit(v)) for v in values])).cast("array<string>")
    end = F.lead("landed_at").over(by_time)
    return steps.withColumns({"version": F.row_number().over(by_time).cast(T.LongType()), "end_date": end}).select(
        *columns, "version", F.col("end_date").isNull().alias("current_flag"), F.col("landed_at").alias("start_date"), "end_date",
        F.col("file_id").cast(T.LongType()).alias("file_id"), F.when(F.col("_before").isNull(), F.array().cast("array<string>")).otherwise(changed).alias("changed_columns"))


def publish_histories(wh: Warehouse, landed: DataFrame, feeds: list[Feed]) -> DataFrame:
    """Publish one history table per destination and its quarantine; returns every version without its values.

    Active feeds that merge by key take part.
    """
    found = []
    for feed in feeds:
        if feed.active and feed.load_mode in KEYED_MODES and feed.keys and set(feed.keys) <= {c.name for c in feed.columns}:
            parsed = parse_feed(first_deliveries(landed, feed), feed)
            wh.publish(f"{feed.table}_history", versions_from_files(parsed.accepted, feed))
            wh.publish(f"{feed.table}_quarantine", parsed.rejected)
            found.append(wh.read(f"{feed.table}_history").select(
                F.lit(feed.feed_id).cast(T.LongType()).alias("feed_id"), F.array(*[F.col(k).cast("string") for k in feed.keys]).alias("key_values"), "version",
                F.col("start_date").alias("valid_from"), F.col("end_date").alias("valid_to"), "file_id", "changed_columns"))
    return reduce(DataFrame.unionByName, found) if found else wh.spark.createDataFrame([], VERSIONS_SCHEMA)
