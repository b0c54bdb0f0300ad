"""Continuous ingestion: apply a feed's load mode to each landed file as it arrives.

The landed-file listing is read as a stream. Each micro-batch's files that the
feed picks up are taken in ascending ``landed_at``, then path, and each file is
one unit with ``as_of`` its ``landed_at``. The files of a micro-batch are parsed
and merged together, with the same result as one batch load after another; the
table is then published once, and one audit row per file logged, under a tag
naming the files. Progress lives in the stream's checkpoint, in those tags and
in the record of loaded files, so after a stop the stream resumes and a replayed
unit is recognised and skipped: each file is applied once by path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedhouse.plans.file_loads import LOADS_SCHEMA, attempt_feed, group_name, loads_table, unit_name
from feedhouse.plans.ingest import AUDIT_TABLE, append_audit_rows, audit_row, next_log_id, run_tag
from feedhouse.sinks.warehouse import Warehouse
from feedhouse.sources.feeds import Feed
from feedhouse.sources.landed import feed_files


def stream_name(wh: Warehouse, feed: Feed) -> str:
    """The name under which a feed's stream into a warehouse runs; Spark allows it once at a time."""
    return f"{wh.root} feed {feed.feed_id}"


def logged_paths(wh: Warehouse, feed: Feed, files: DataFrame) -> set[str]:
    """The paths among ``files`` that the feed has loaded and logged before."""
    logged = wh.tags(AUDIT_TABLE)
    loads = wh.read(loads_table(feed)).where(F.col("feed_id") == feed.feed_id).join(files.select("path"), "path", "left_semi")
    return {r.path for r in loads.select("path", "tag").distinct().collect() if r.tag in logged}


def apply_files(spark: SparkSession, wh: Warehouse, batch: DataFrame, feed: Feed) -> list[str]:
    """Apply every new file of a micro-batch that the feed picks up, in landing order; returns their paths."""
    log_id = next_log_id(wh)
    wh.create_if_absent(loads_table(feed), LOADS_SCHEMA)
    listed = feed_files(batch, feed).groupBy("path").agg(F.min("landed_at").alias("landed_at")).orderBy("landed_at", "path").collect()
    if not listed:
        return []
    known, logged = logged_paths(wh, feed, spark.createDataFrame(listed)), wh.tags(AUDIT_TABLE)
    files = [f for f in listed if f.path not in known and run_tag(f.landed_at, feed.feed_id, unit_name(f.path)) not in logged]
    if files:
        tag = run_tag(files[0].landed_at, feed.feed_id, group_name([f.path for f in files]))
        attempts = attempt_feed(wh, batch, feed, files, tag)
        append_audit_rows(wh, [audit_row(feed, log_id + n, *attempt) for n, attempt in enumerate(attempts)], tag)
    return [f.path for f in files]


def start_file_stream(spark: SparkSession, wh: Warehouse, landed: DataFrame, feed: Feed, checkpoint: str,
                      available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Start the stream of landed files into the feed's destination."""
    writer = landed.writeStream.foreachBatch(lambda df, _epoch: apply_files(spark, wh, df, feed)).option(
        "checkpointLocation", checkpoint).queryName(stream_name(wh, feed))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time or "10 minutes")
    return writer.start()
