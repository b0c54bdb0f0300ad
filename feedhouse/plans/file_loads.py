"""Loading many landed files of one feed in one pass, with the result of loading them one after another.

Each file keeps its own time, verdict and counts: a file that its load mode refuses changes nothing, the others are merged
in turn, and the table is published once for all of them. What the load does to each file is recorded before the table is
published, so that a load that was stopped in between can still be logged.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedhouse.functions.tracking import stamp_new
from feedhouse.operators.merge import TURN, inserted_in_turn
from feedhouse.plans import ingest
from feedhouse.plans.ingest import LoadFailed, run_tag
from feedhouse.sinks.warehouse import Warehouse
from feedhouse.sources.feeds import Feed

log = logging.getLogger(__name__)

LOADS_SCHEMA = T.StructType([
    T.StructField("tag", T.StringType()),
    T.StructField("feed_id", T.LongType()),
    T.StructField("path", T.StringType()),
    T.StructField("started_at", T.TimestampNTZType()),
    T.StructField("source_count", T.LongType()),
    T.StructField("destination_count", T.LongType()),
    T.StructField("status", T.StringType()),
    T.StructField("error_message", T.StringType()),
])


def loads_table(feed: Feed) -> str:
    """Where the loads of the feed's destination record what they do to each file."""
    return f"{feed.table}_loads"


def unit_name(path: str) -> str:
    """A stable name for the load of one landed file on its own."""
    return "file" + hashlib.sha256(path.encode("utf-8")).hexdigest()


def group_name(paths: Sequence[str]) -> str:
    """A stable name for the load of these files together."""
    return "files" + hashlib.sha256("\n".join(paths).encode("utf-8")).hexdigest()


def chosen_files(landed: DataFrame, paths: Sequence[str]) -> DataFrame:
    """The given files, each as it was listed first, dealt out by path so that many files are parsed at the same time."""
    wanted = landed.sparkSession.createDataFrame([(p,) for p in paths], "path string")
    order = Window.partitionBy("path").orderBy("landed_at", "file_id", "length")
    found = landed.join(F.broadcast(wanted), "path", "left_semi").withColumn("_listed", F.row_number().over(order))
    return found.where("_listed = 1").drop("_listed")


def record_loads(wh: Warehouse, feed: Feed, files: Sequence[Row], attempts: Sequence[tuple], tag: str) -> None:
    rows = [(tag, feed.feed_id, f.path, started, *rest) for f, (started, _, *rest) in zip(files, attempts, strict=True)]
    wh.append(loads_table(feed), wh.spark.createDataFrame(rows, LOADS_SCHEMA).coalesce(1), tag=tag)
    wh.compact(loads_table(feed))


def recorded_loads(wh: Warehouse, feed: Feed, files: Sequence[Row], tag: str) -> list[tuple]:
    """What a load that was published but not logged did to each file, from its last record."""
    ended = wh.committed_at(feed.table, tag)
    rows = wh.read(loads_table(feed)).where(F.col("tag") == tag).orderBy("started_at").collect()
    last = {r.path: (r.started_at, ended, r.source_count, r.destination_count, r.status, r.error_message) for r in rows}
    return [last[f.path] for f in files]


def load_together(wh: Warehouse, landed: DataFrame, feed: Feed, files: Sequence[Row], tag: str) -> list[tuple]:
    """Load ``files``, given in landing order, and publish the feed's table once; returns an attempt for each file."""
    started, mode = dt.datetime.now(), feed.load_mode
    ingest.check_feed(feed)
    new = not wh.exists(feed.table)
    target = wh.spark.createDataFrame([], ingest.mapping_schema(feed)) if new else ingest.prepare_destination(wh, feed)
    found = ingest.stage(wh.spark, wh, feed, chosen_files(landed, [f.path for f in files]), tag)
    checked = found.accepted.select("path", F.lit(True).alias("ok")).unionByName(found.quarantine.select("path", F.lit(False).alias("ok")))
    counts = {r.path: (r.records, r.accepted) for r in checked.groupBy("path").agg(
        F.count(F.lit(1)).alias("records"), F.count_if("ok").alias("accepted")).collect()}
    refused = {f.path: ingest.refusal(mode, *counts.get(f.path, (0, 0))) for f in files}
    loaded = {path: n for path, (_, n) in counts.items() if n and not refused[path]}

    source, keys, inserted = None, [], loaded
    if mode != "APPEND" and loaded:
        keys = ingest.resolve_keys(feed, target)
        rows = ingest.latest_per_key(found.accepted, feed, target, keys, per_file=True)
        source = rows.withColumn(TURN, F.struct(F.col("landed_at").alias("at"), F.col("path").alias("name"))).drop("landed_at", "path")
        inserted = {r["name"]: r["count"] for r in inserted_in_turn(target, source, keys).collect()}

    total, attempts = target.count(), []
    for f in files:
        records, accepted = counts.get(f.path, (0, 0))
        if error := refused[f.path]:
            attempts.append((started, started, records if mode == "APPEND" else 0, 0, "FAILED", error))
        else:
            total += inserted.get(f.path, 0)
            attempts.append((started, started, accepted, total, "SUCCESS", None))
    record_loads(wh, feed, files, attempts, tag)

    if source is not None:
        ingest.merge_into(wh, feed, target, source, keys, None, tag)
    elif loaded:
        whole = found.accepted.join(found.quarantine.select("path").distinct(), "path", "left_anti")
        rows = ingest.conform(whole, target, extra=(F.col("landed_at").alias("_landed_at"),))
        wh.append(feed.table, stamp_new(rows, F.col("_landed_at")).drop("_landed_at"), tag=tag)
    elif not all(refused.values()):
        wh.publish(feed.table, target, tag=tag) if new else wh.patch(feed.table, None, tag=tag)
    ended = dt.datetime.now()
    return [(begun, ended, *rest) for begun, _, *rest in attempts]


def attempt_feed(wh: Warehouse, landed: DataFrame, feed: Feed, files: Sequence[Row], tag: str) -> list[tuple]:
    """Load a feed's files in landing order; returns start, end, counts, status and error of each.

    A load published before a stop is not repeated. Where the files cannot be loaded together, they are loaded one by one,
    so that a fault in one of them does not stop the others.
    """
    done = wh.tags(feed.table) if wh.exists(feed.table) else set()
    if tag in done:
        return recorded_loads(wh, feed, files, tag)
    alone = [run_tag(f.landed_at, feed.feed_id, unit_name(f.path)) for f in files]
    if not done & set(alone):
        try:
            return load_together(wh, landed, feed, files, tag)
        except Exception as e:
            if wh.exists(feed.table) and tag in wh.tags(feed.table):
                raise
            if not isinstance(e, LoadFailed):
                log.warning("feed %s: loading %s files one by one: %s", feed.feed_id, len(files), e)
    attempts = [ingest.published_load(wh, feed, name) if name in done else
                ingest.attempt_feed(wh.spark, wh, chosen_files(landed, [f.path]), feed, f.landed_at, name) for f, name in zip(files, alone)]
    record_loads(wh, feed, files, attempts, tag)
    return attempts
