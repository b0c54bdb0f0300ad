"""Loading feeds into tracked raw tables, with an audit row per attempt.

A load of one feed:

1. creates the destination from the feed's mapping if it is absent, and adds
   any missing tracking columns (flag TRUE, dates NULL) and mapped columns
   (NULL in the rows so far);
2. stages this run's parse of the feed's files in a folder of its own:
   accepted rows, and rejected records kept in quarantine with path and text;
3. keeps one row per key (latest ``landed_at``, then greatest path, then the
   smallest remaining values in mapping order, NULLs first);
4. merges into the destination by the feed's mode and publishes one finished
   snapshot, which rewrites only the parts of a large table that change
   (APPEND adds an append snapshot with every record of every file);
5. appends one audit row with counts, status and error.

INCREMENTAL and BULK fail when no record is accepted; APPEND fails, writing
nothing, when any value does not fit its type. A failure of one feed is logged
and never stops the next. Snapshots are tagged with the run and feed, so a
rerun with the same ``as_of`` skips feeds that were already published.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid
from collections.abc import Callable
from concurrent.futures import Executor, ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedhouse.functions.tracking import TRACKING_FIELDS, TRACKING_COLUMNS, stamp_new, ts_literal, \
    with_missing_tracking
from feedhouse.operators.dedup import one_row_per_key, survivor_order
from feedhouse.operators.keys import next_id
from feedhouse.operators.merge import OPERATION, marked_merge, merge_in_turn, split_matchable
from feedhouse.runtime import shared_scratch
from feedhouse.sinks.warehouse import PART, Warehouse
from feedhouse.sources.feeds import LOAD_MODES, Feed
from feedhouse.sources.landed import parse_feed, split_checked

log = logging.getLogger(__name__)

# Feeds whose files are parsed at the same time; they are still merged one after another.
STAGED_AT_ONCE = 4
# Bytes from which a table is merged only where the source may have its keys.
SPLIT_BYTES = 1 << 24

AUDIT_TABLE = "data_ingestion_log"
AUDIT_SCHEMA = T.StructType(
    [
        T.StructField("log_id", T.LongType()),
        T.StructField("feed_id", T.LongType()),
        T.StructField("source", T.StringType()),
        T.StructField("destination", T.StringType()),
        T.StructField("stage", T.StringType()),
        T.StructField("file_format", T.StringType()),
        T.StructField("load_type", T.StringType()),
        T.StructField("started_at", T.TimestampNTZType()),
        T.StructField("ended_at", T.TimestampNTZType()),
        T.StructField("source_count", T.LongType()),
        T.StructField("destination_count", T.LongType()),
        T.StructField("status", T.StringType()),
        T.StructField("error_message", T.StringType()),
    ]
)


class LoadFailed(RuntimeError):
    """A load that ends without publishing, with the counts to log."""

    def __init__(self, message: str, source_count: int = 0):
        super().__init__(message)
        self.source_count = source_count


@dataclass(frozen=True)
class LoadOutcome:
    feed_id: int
    status: str
    source_count: int
    destination_count: int
    error: str | None
    log_id: int | None


def run_tag(as_of: dt.datetime, feed_id: int, unit: str | None = None) -> str:
    """Snapshot tag naming one feed's load in one run, or one unit of its input whatever the run."""
    return f"feed{feed_id}-{unit}" if unit else f"run{as_of:%Y%m%dT%H%M%S%f}-feed{feed_id}"


def mapping_schema(feed: Feed) -> T.StructType:
    """A destination created from a feed's mapping: mapped types, then tracking columns."""
    return T.StructType([T.StructField(c.name, c.field_type.spark_type) for c in feed.columns] + list(TRACKING_FIELDS))


def prepare_destination(wh: Warehouse, feed: Feed) -> DataFrame:
    """The destination with every tracking and mapped column; missing tracking columns are added at once.

    Missing mapped columns are NULL here and join the table with the rows that the load writes.
    """
    wh.create_if_absent(feed.table, mapping_schema(feed))
    table = wh.read(feed.table)
    if not set(TRACKING_COLUMNS) <= set(table.columns):
        wh.publish(feed.table, with_missing_tracking(table))
        table = wh.read(feed.table)
    return with_mapped_columns(table, feed)


def with_mapped_columns(table: DataFrame, feed: Feed) -> DataFrame:
    have = {c.lower() for c in table.columns}
    return table.withColumns({c.name: F.lit(None).cast(c.field_type.spark_type) for c in feed.columns if c.name not in have})


def resolve_keys(feed: Feed, target: DataFrame) -> list[str]:
    """The feed's key names matched to destination columns, ignoring case."""
    by_lower = {c.lower(): c for c in target.columns}
    missing = [k for k in feed.keys if k.lower() not in by_lower]
    if missing:
        raise LoadFailed(f"key columns {missing} are not in {feed.table}")
    return [by_lower[k.lower()] for k in feed.keys]


def conform(rows: DataFrame, target: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Source rows in the destination's column order and types; unmapped columns NULL."""
    have = {c.lower(): c for c in rows.columns}
    cols = []
    for f in target.schema.fields:
        if f.name in TRACKING_COLUMNS:
            continue
        src = have.get(f.name.lower())
        value = F.col(src) if src else F.lit(None)
        cols.append(value.cast(f.dataType).alias(f.name))
    return rows.select(*cols, *extra)


@dataclass(frozen=True)
class Staged:
    accepted: DataFrame
    quarantine: DataFrame
    records: int
    accepted_count: int


def staging_folder(wh: Warehouse, feed: Feed, tag: str) -> str:
    """Where the attempts of one feed's load in one run stage their parse, one sub-folder each."""
    return f"{wh.root}/_staging/{feed.table}/{tag}"


def published_load(wh: Warehouse, feed: Feed, tag: str) -> tuple[dt.datetime, dt.datetime, int, int, str, None]:
    """Start, end, counts and status of a load that was published but not logged, read from what it left.

    It started with its last committed staging attempt (every attempt stages the same files) and ended with its snapshot.
    """
    started = ended = wh.committed_at(feed.table, tag)
    accepted = 0
    if attempts := wh.committed_folders(staging_folder(wh, feed, tag)):
        started = dt.datetime.strptime(attempts[-1].rsplit("/", 1)[1].split("-")[1], "%Y%m%dT%H%M%S%f")
        accepted = wh.spark.read.parquet(attempts[-1]).where("_ok").count()
    return started, ended, accepted, wh.read(feed.table, tag=tag).count(), "SUCCESS", None


def stage(spark: SparkSession, wh: Warehouse, feed: Feed, landed: DataFrame, tag: str) -> Staged:
    """Parse once and write this run's checked records apart from other runs.

    Accepted rows and quarantined records (path, raw text, reason) are both
    read back from that one write; their counts are observed while writing.
    """
    parsed = parse_feed(landed, feed, check_count=feed.load_mode != "APPEND")
    folder = f"{staging_folder(wh, feed, tag)}/attempt-{dt.datetime.now():%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
    seen = Observation("staged")
    checked = parsed.checked.observe(
        seen, F.count(F.lit(1)).alias("records"), F.count(F.when(F.col("_ok"), 1)).alias("accepted"))
    checked.write.mode("errorifexists").parquet(folder)
    metrics = seen.get
    back = spark.read.schema(parsed.checked.schema).parquet(folder)
    accepted, quarantine = split_checked(back, [c.name for c in feed.columns])
    return Staged(accepted, quarantine, int(metrics["records"]), int(metrics["accepted"]))


def stage_ahead(pool: Executor, wh: Warehouse, feeds: list[Feed], landed: DataFrame, tags: dict[int, str]
                ) -> dict[int, Callable[[], Staged]]:
    """Begin parsing the files of several feeds, so that small ones do not wait for each other; by feed id.

    Feeds without files are settled by one look at the listing.
    """
    usable = [f for f in feeds if f.columns and f.prefix is not None]
    taken = landed.agg(*[F.coalesce(F.bool_or(F.col("path").startswith(f.prefix)), F.lit(False)) for f in usable]).first() if usable else ()

    def nothing(feed: Feed) -> Staged:
        accepted, quarantine = split_checked(parse_feed(landed.limit(0), feed).checked, [c.name for c in feed.columns])
        return Staged(accepted, quarantine, 0, 0)

    return {f.feed_id: pool.submit(stage, wh.spark, wh, f, landed, tags[f.feed_id]).result if any_file else partial(nothing, f)
            for f, any_file in zip(usable, taken, strict=True)}


def latest_per_key(accepted: DataFrame, feed: Feed, target: DataFrame, keys: list[str], per_file: bool = False) -> DataFrame:
    """The accepted rows that a merge applies: the mapped columns, one row per key, and all rows without a key.

    With ``per_file``, one row per key and file, which keeps the file's ``landed_at`` and ``path``.
    """
    by_lower = {c.lower(): c for c in target.columns}
    source = conform(accepted, target, extra=("landed_at", "path"))
    rest = [by_lower[c.name] for c in feed.columns if c.name in by_lower and by_lower[c.name] not in keys]
    survivors = one_row_per_key(source, [*keys, "path"] if per_file else keys, survivor_order(["landed_at"], rest, greatest=["path"]))
    mapped = {c.name for c in feed.columns} | ({"landed_at", "path"} if per_file else set())
    return survivors.select(*(c for c in survivors.columns if c.lower() in mapped))


def merged_apart(wh: Warehouse, feed: Feed, rows: DataFrame, source: DataFrame, keys: list[str], as_of: Column | None
                 ) -> tuple[DataFrame, DataFrame | None]:
    """``rows`` of the feed's table after the merge, with ``OPERATION``; without ``as_of``, ``source`` holds several loads.

    Only those rows of a large table take part in the joins that the source may match; the others come second, as they are.
    """
    def merge(held: DataFrame) -> DataFrame:
        return merge_in_turn(held, source, keys, feed.load_mode) if as_of is None else marked_merge(held, source, keys, feed.load_mode, as_of)

    if not is_large(wh, feed):
        return merge(rows), None
    near, far = split_matchable(rows, source, keys)
    return merge(near), far


def merged(wh: Warehouse, feed: Feed, rows: DataFrame, source: DataFrame, keys: list[str], as_of: Column | None) -> DataFrame:
    """All rows of :func:`merged_apart` together."""
    near, far = merged_apart(wh, feed, rows, source, keys, as_of)
    return near if far is None else near.unionByName(far.withColumn(OPERATION, F.lit(None).cast("string")), allowMissingColumns=True)


def is_large(wh: Warehouse, feed: Feed) -> bool:
    return wh.exists(feed.table) and wh.size(feed.table) >= SPLIT_BYTES


def merge_into(wh: Warehouse, feed: Feed, target: DataFrame, source: DataFrame, keys: list[str], as_of: Column | None, tag: str) -> int:
    """Merge ``source`` into the feed's table and publish it; returns the table's row count.

    Without ``as_of``, ``source`` holds several loads, which are merged in turn, each as of its own time.

    A table laid out in parts by these keys is read and compared only where ``source`` has keys, and written only where
    a row changes. Any other table is rewritten, unless it is large and no row changes, and laid out in parts once it is
    large enough.
    """
    layout = wh.layout(feed.table)
    if layout is None or layout.keys != tuple(keys):
        after = merged(wh, feed, target, source, keys, as_of)
        if is_large(wh, feed) and wh.schema(feed.table).names == target.columns and after.where(F.col(OPERATION).isNotNull()).isEmpty():
            wh.patch(feed.table, None, tag=tag)
            return target.count()
        return wh.publish(feed.table, after.select(*target.columns), tag=tag, keys=keys)
    shared_scratch(wh.spark)
    source = source.withColumn(PART, layout.part()).checkpoint(eager=True)

    def parts_of(rows: DataFrame) -> list[int]:
        return sorted(r[0] for r in rows.select(layout.part()).distinct().collect())

    def held(parts: list[int]) -> DataFrame:
        return with_mapped_columns(wh.read(feed.table, parts), feed)

    marked = merged(wh, feed, held(parts_of(source)), source.drop(PART), keys, as_of)
    changed = parts_of(marked.where(F.col(OPERATION).isNotNull()))
    if not changed:
        wh.patch(feed.table, None, tag=tag)
    else:
        part_source = source.where(F.col(PART).isin(changed)).drop(PART)
        rows = held(changed)
        near, far = merged_apart(wh, feed, rows, part_source, keys, as_of)
        wh.patch(feed.table, near.select(*rows.columns), tag=tag, untouched=far)
    return wh.read(feed.table).count()


def change_table(feed: Feed) -> str:
    """Where the rows that loads changed in the feed's destination are published."""
    return f"{feed.table}_changes"


def publish_changes(wh: Warehouse, feed: Feed, marked: DataFrame, tag: str) -> None:
    """Publish the rows that a load inserts, overwrites or closes, in full, once per load."""
    name = change_table(feed)
    if tag not in wh.tags(name):
        wh.append(name, marked.where(F.col(OPERATION).isNotNull()), tag=tag)


def check_feed(feed: Feed) -> None:
    """Raise LoadFailed for a feed that no file can be loaded by."""
    if feed.load_mode not in LOAD_MODES:
        raise LoadFailed(f"unknown load type {feed.load_mode}")
    if feed.mapping_error:
        raise LoadFailed(feed.mapping_error)
    if not feed.columns:
        raise LoadFailed("the feed has no active column mapping")


def refusal(mode: str, records: int, accepted: int) -> str | None:
    """Why a load mode refuses what was read, or None."""
    if mode == "APPEND" and records > accepted:
        return "a value does not fit its column type"
    if mode in ("INCREMENTAL", "BULK") and accepted == 0:
        return "no record was accepted"
    return None


def load_feed(spark: SparkSession, wh: Warehouse, landed: DataFrame, feed: Feed, as_of: dt.datetime,
              tag: str | None = None, record_changes: bool = False, staged: Callable[[], Staged] | None = None
              ) -> tuple[int, int]:
    """Load one feed by its mode; returns (source count, destination count) or raises LoadFailed.

    With ``record_changes`` the changed rows are published first (:func:`publish_changes`). ``staged`` gives the feed's
    parsed files where that was begun already.
    """
    mode = feed.load_mode
    check_feed(feed)
    tag = tag or run_tag(as_of, feed.feed_id)
    new = not wh.exists(feed.table)
    # A new destination takes the mapping's schema; its first published snapshot creates it.
    target = spark.createDataFrame([], mapping_schema(feed)) if new else prepare_destination(wh, feed)
    found = staged() if staged else stage(spark, wh, feed, landed, tag)
    accepted, n_accepted = found.accepted, found.accepted_count
    stamp = ts_literal(as_of)
    if found.records == 0 and mode in ("FULL", "APPEND"):
        if new:
            return 0, wh.publish(feed.table, target, tag=tag)
        wh.patch(feed.table, None, tag=tag)
        return 0, target.count()
    if reason := refusal(mode, found.records, n_accepted):
        raise LoadFailed(reason, found.records if mode == "APPEND" else 0)
    if mode == "APPEND":
        before = 0 if new else target.count()
        rows = conform(accepted, target)
        if record_changes:
            publish_changes(wh, feed, marked_merge(target.limit(0), rows, [], mode, stamp), tag)
        added = wh.append(feed.table, stamp_new(rows, stamp), tag=tag)
        return found.records, before + added
    keys = resolve_keys(feed, target)
    if n_accepted == 0 and not new:
        wh.patch(feed.table, None, tag=tag)
        return 0, target.count()
    survivors = latest_per_key(accepted, feed, target, keys)
    if record_changes:
        publish_changes(wh, feed, merged(wh, feed, target, survivors, keys, stamp), tag)
    return n_accepted, merge_into(wh, feed, target, survivors, keys, stamp, tag)


def next_log_id(wh: Warehouse) -> int:
    """One above the largest log id issued so far, creating the log when it is new."""
    if wh.exists(AUDIT_TABLE):
        return next_id(wh.read(AUDIT_TABLE), "log_id")
    wh.create_if_absent(AUDIT_TABLE, AUDIT_SCHEMA)
    return 1


def audit_row(feed: Feed, log_id: int, started: dt.datetime, ended: dt.datetime, source_count: int,
              destination_count: int, status: str, error: str | None) -> tuple:
    return (log_id, feed.feed_id, feed.source_path, feed.destination, feed.stage, feed.file_format, feed.load_mode,
            started, ended, source_count, destination_count, status, error)


def append_audit_rows(wh: Warehouse, rows: list[tuple], tag: str) -> None:
    """Append audit rows as one snapshot, then fold many small snapshots into one when needed."""
    wh.append(AUDIT_TABLE, wh.spark.createDataFrame(rows, AUDIT_SCHEMA), tag=tag)
    wh.compact(AUDIT_TABLE)


def append_audit(wh: Warehouse, feed: Feed, started: dt.datetime, ended: dt.datetime, source_count: int,
                 destination_count: int, status: str, error: str | None, tag: str,
                 log_id: int | None = None) -> int:
    """Append one audit row and return its id: ``log_id``, or the next free id when not given."""
    log_id = next_log_id(wh) if log_id is None else log_id
    append_audit_rows(wh, [audit_row(feed, log_id, started, ended, source_count, destination_count, status, error)],
                      tag)
    return log_id


def attempt_feed(spark: SparkSession, wh: Warehouse, landed: DataFrame, feed: Feed, as_of: dt.datetime,
                 tag: str, record_changes: bool = False, staged: Callable[[], Staged] | None = None
                 ) -> tuple[dt.datetime, dt.datetime, int, int, str, str | None]:
    """Load one feed; returns its start, end, counts, status and error. Failures are caught, never raised."""
    started = dt.datetime.now()
    try:
        source_count, destination_count = load_feed(spark, wh, landed, feed, as_of, tag, record_changes, staged)
        status, error = "SUCCESS", None
    except LoadFailed as e:
        source_count, destination_count, status, error = e.source_count, 0, "FAILED", str(e)
    except Exception as e:  # one feed's failure must not stop the others
        log.warning("feed %s failed: %s", feed.feed_id, e)
        source_count, destination_count, status, error = 0, 0, "FAILED", str(e)
    return started, dt.datetime.now(), source_count, destination_count, status, error


def run_feed(spark: SparkSession, wh: Warehouse, landed: DataFrame, feed: Feed, as_of: dt.datetime,
             unit: str | None = None, log_id: int | None = None) -> LoadOutcome:
    """Load one feed and log the attempt; failures are logged, never raised."""
    tag = run_tag(as_of, feed.feed_id, unit)
    started, ended, source_count, destination_count, status, error = attempt_feed(spark, wh, landed, feed, as_of, tag)
    log_id = append_audit(wh, feed, started, ended, source_count, destination_count, status, error, tag, log_id)
    return LoadOutcome(feed.feed_id, status, source_count, destination_count, error, log_id)


def audit_rows(wh: Warehouse, tags: set[str]) -> DataFrame:
    """The audit rows appended under the given tags."""
    return wh.read_units(AUDIT_TABLE, tags) if wh.exists(AUDIT_TABLE) else wh.spark.createDataFrame([], AUDIT_SCHEMA)


def apply_once(spark: SparkSession, wh: Warehouse, landed: DataFrame, feed: Feed, as_of: dt.datetime,
               unit: str | None = None, log_id: int | None = None) -> tuple[str, bool]:
    """Load and log one feed (or one unit of it) unless its tag shows it was already applied.

    Returns the unit's tag and whether an audit row was appended. A unit
    published before a stop but not yet logged is logged from its staged rows
    without loading again.
    """
    tag = run_tag(as_of, feed.feed_id, unit)
    if tag in wh.tags(AUDIT_TABLE):
        return tag, False
    if wh.exists(feed.table) and tag in wh.tags(feed.table):
        append_audit(wh, feed, *published_load(wh, feed, tag), tag, log_id)
        return tag, True
    run_feed(spark, wh, landed, feed, as_of, unit, log_id)
    return tag, True


def ingest_feeds(spark: SparkSession, wh: Warehouse, landed: DataFrame, feeds: list[Feed], as_of: dt.datetime,
                 after_feed: Callable[[Feed, str], None] | None = None, record_changes: bool = False) -> DataFrame:
    """Run every active feed by its mode, one after another; return this run's audit rows.

    Inactive feeds (flag false or NULL) are not selected; an unknown mode is
    skipped with a warning and logged nowhere. The run's audit rows are
    appended together once every feed has been tried, as one snapshot tagged
    with the run. A finished run is not repeated; after a stop, a rerun with
    the same ``as_of`` skips the feeds whose destination already holds this
    run's snapshot and logs them from their staged rows. ``after_feed`` is called
    with each feed and its status right after its turn.
    """
    run = f"run{as_of:%Y%m%dT%H%M%S%f}"
    if run in wh.tags(AUDIT_TABLE):
        return audit_rows(wh, {run})
    log_id = next_log_id(wh)
    running = [f for f in feeds if f.active and f.load_mode in LOAD_MODES]
    for feed in feeds:
        if feed.active and feed.load_mode not in LOAD_MODES:
            log.warning("feed %s has unknown load type %s; skipped", feed.feed_id, feed.load_mode)
    tags = {f.feed_id: run_tag(as_of, f.feed_id) for f in running}
    published = {f.feed_id for f in running if wh.exists(f.table) and tags[f.feed_id] in wh.tags(f.table)}
    rows = []
    with ThreadPoolExecutor(STAGED_AT_ONCE) as pool:
        staged = stage_ahead(pool, wh, [f for f in running if f.feed_id not in published], landed, tags)
        for number, feed in enumerate(running):
            tag = tags[feed.feed_id]
            if feed.feed_id in published:
                attempt = published_load(wh, feed, tag)
            else:
                attempt = attempt_feed(spark, wh, landed, feed, as_of, tag, record_changes, staged.get(feed.feed_id))
            if after_feed:
                after_feed(feed, attempt[4])
            rows.append(audit_row(feed, log_id + number, *attempt))
    if rows:
        append_audit_rows(wh, rows, run)
    return audit_rows(wh, {run})
