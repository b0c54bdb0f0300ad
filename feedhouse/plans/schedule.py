"""Scheduled ingestion into one lasting warehouse, each run building on the one before.

A run covers every file that landed before it, so APPEND feeds load old files again and merged rows that an earlier run
closed stay closed. After each feed's turn, one row about its table is appended under the feed's own tag. Together with
the tags of the loaded tables and of the audit log this is the record of progress: a run that was stopped goes on with
the feed that it had reached, and a finished one is not repeated.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedhouse.plans.ingest import ingest_feeds, run_tag
from feedhouse.sinks.warehouse import Warehouse
from feedhouse.sources.feeds import Feed

RUNS_TABLE = "scheduled_runs"
RUNS_SCHEMA = T.StructType([
    T.StructField("run_at", T.TimestampNTZType()),
    T.StructField("feed_id", T.LongType()),
    T.StructField("destination", T.StringType()),
    T.StructField("load_type", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("table_rows", T.LongType()),
    T.StructField("current_rows", T.LongType()),
])


def landing_days(landed: DataFrame) -> list[dt.datetime]:
    """The midnights that end the days on which files landed, in order."""
    days = landed.where("landed_at IS NOT NULL").select(F.to_date("landed_at").alias("day")).distinct().orderBy("day").collect()
    return [dt.datetime.combine(r.day, dt.time()) + dt.timedelta(days=1) for r in days]


def record_turn(wh: Warehouse, feed: Feed, run_at: dt.datetime, status: str) -> None:
    """Append how a feed's table stands right after its turn, once per run and feed."""
    tag = run_tag(run_at, feed.feed_id)
    if tag in wh.tags(RUNS_TABLE):
        return
    total = current = 0
    if wh.exists(feed.table):
        total, current = wh.read(feed.table).agg(F.count(F.lit(1)), F.count_if("current_flag")).first()
    row = (run_at, feed.feed_id, feed.destination, feed.load_mode, status, total, current)
    wh.append(RUNS_TABLE, wh.spark.createDataFrame([row], RUNS_SCHEMA).coalesce(1), tag=tag)


def run_schedule(wh: Warehouse, landed: DataFrame, feeds: list[Feed], run_times: list[dt.datetime]) -> DataFrame:
    """Ingest once at each of ``run_times`` and return, per run and feed, how the destination stood after its turn.

    The warehouse keeps its tables, its audit log and the returned rows of all runs so far.
    """
    wh.create_if_absent(RUNS_TABLE, RUNS_SCHEMA)
    for run_at in run_times:
        before = landed.where(F.col("landed_at") < F.lit(run_at))
        ingest_feeds(wh.spark, wh, before, feeds, run_at, after_feed=lambda feed, status, at=run_at: record_turn(wh, feed, at, status))
        wh.compact(RUNS_TABLE)
    return wh.read(RUNS_TABLE)
