"""Loading every stage from one stream: each landed file goes to the table of every active feed that picks it up.

The listing of all stages is read as a stream. A file and a feed that takes it are one unit, loaded exactly as a batch
load of that file would, with ``as_of`` the time it landed. The units of a micro-batch are applied in order of landing,
path and feed, those of one feed together, and then recorded. A stop leaves each table with whole units, tagged by
micro-batch and feed, so the replayed micro-batch loads only the others and records the same counts.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from itertools import groupby

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from feedhouse.plans.file_loads import attempt_feed
from feedhouse.plans.ingest import AUDIT_SCHEMA, AUDIT_TABLE, append_audit_rows, audit_row, next_log_id
from feedhouse.sinks.warehouse import Warehouse
from feedhouse.sources.feeds import LOAD_MODES, Feed

# Tables that are loaded at the same time; each has one writer.
TABLES_AT_ONCE = 4

UNITS_TABLE = "landed_units"
FILE_FIELDS = [T.StructField("path", T.StringType()), T.StructField("file_id", T.LongType()),
               T.StructField("landed_at", T.TimestampNTZType()), T.StructField("length", T.LongType())]
UNITS_SCHEMA = T.StructType(FILE_FIELDS + AUDIT_SCHEMA.fields)


def new_files(wh: Warehouse, listing: DataFrame) -> DataFrame:
    """Each path of a micro-batch once, as it was listed first, without the paths of earlier micro-batches."""
    first = listing.groupBy("path").agg(F.min(F.struct("landed_at", "file_id", "length")).alias("first")).select("path", "first.*")
    return first.join(wh.read(UNITS_TABLE).select("path").distinct(), "path", "left_anti")


def load_units(wh: Warehouse, listing: DataFrame, feeds: list[Feed], epoch: str) -> None:
    """Load all units of a micro-batch and record them under the name of the micro-batch, unless that was done before."""
    if epoch not in wh.tags(UNITS_TABLE):
        takers = [f for f in feeds if f.active and f.load_mode in LOAD_MODES and f.prefix is not None]
        files = new_files(wh, listing).orderBy("landed_at", "path").collect()
        units = [(feed, file) for file in files for feed in sorted(takers, key=lambda f: f.feed_id) if file.path.startswith(feed.prefix)]

        def load_table(table: str) -> list[tuple]:
            """Load the units of one table. Feeds that share it take turns, as their files landed."""
            loads = []
            for number, (feed_id, turn) in enumerate(groupby((u for u in units if u[0].table == table), key=lambda u: u[0].feed_id)):
                feed, files = next(f for f in takers if f.feed_id == feed_id), [file for _, file in turn]
                attempts = attempt_feed(wh, listing, feed, files, f"{epoch}-{number}-feed{feed_id}")
                loads += [(feed, file, attempt) for file, attempt in zip(files, attempts, strict=True)]
            return loads

        with ThreadPoolExecutor(TABLES_AT_ONCE) as pool:
            loads = [load for found in pool.map(load_table, sorted({feed.table for feed, _ in units})) for load in found]
        loads.sort(key=lambda u: (u[1].landed_at, u[1].path, u[0].feed_id))
        log_id = next_log_id(wh)
        rows = [(file.path, file.file_id, file.landed_at, file.length, *audit_row(feed, log_id + n, *attempt))
                for n, (feed, file, attempt) in enumerate(loads)]
        wh.append(UNITS_TABLE, wh.spark.createDataFrame(rows, UNITS_SCHEMA).coalesce(1), tag=epoch)
    if epoch not in wh.tags(AUDIT_TABLE):
        logged = wh.read_units(UNITS_TABLE, [epoch]).select(*AUDIT_SCHEMA.names).collect()
        append_audit_rows(wh, [tuple(r) for r in logged], epoch)


def start_stage_stream(wh: Warehouse, listing: DataFrame, feeds: list[Feed], checkpoint: str, available_now: bool = True
                       ) -> StreamingQuery:
    """Start loading the files of a streamed listing, a few at a time or as they land."""
    wh.create_if_absent(UNITS_TABLE, UNITS_SCHEMA)
    writer = listing.writeStream.foreachBatch(lambda batch, number: load_units(wh, batch, feeds, f"epoch{number:010d}"))
    writer = writer.option("checkpointLocation", checkpoint).queryName("stage files")
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 minutes")).start()


def loaded_units(wh: Warehouse) -> DataFrame:
    """Every file and feed loaded so far: how it ended, records loaded, and the table's rows right after."""
    ok = F.col("status") == "SUCCESS"
    return wh.read(UNITS_TABLE).select(
        "path", "feed_id", "file_id", "landed_at", "length", "load_type", "status",
        F.when(ok, F.col("source_count")).otherwise(0).alias("loaded"), F.when(ok, F.col("destination_count")).otherwise(0).alias("destination_count"))
