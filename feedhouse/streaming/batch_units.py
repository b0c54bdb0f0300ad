"""Keeping customer history current from a stream of change batches.

Change rows are read as a stream. Every micro-batch is first added to a change
log under a tag naming the micro-batch, so a replayed micro-batch adds nothing
twice. A change batch is one unit, applied through the Type 2 merge when a
later batch id has been seen, or when the stream has drained its input. Units
apply in ascending batch id, each with ``as_of`` equal to its latest
``extracted_at``, and each publishes the history table under a tag naming the
batch and how many rows of the log the history holds. Where an applied batch
has gained rows since, that number no longer fits: the history up to there is
then rebuilt from its first snapshot and the log, so late rows are never lost.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedhouse.operators.history import table_after, versions_by_unit
from feedhouse.plans.batches import CUSTOMER_KEYS, batch_order, replay_batches
from feedhouse.sinks.warehouse import Warehouse

CHANGES = "customer_changes"
UNIT_TAG = re.compile(r"batch(\d+)-rows(\d+)")


def _unit_tag(batch_id: int, rows: int) -> str:
    return f"batch{batch_id:010d}-rows{rows}"


def applied_batches(wh: Warehouse, history: str) -> set[int]:
    return {int(m[1]) for m in map(UNIT_TAG.fullmatch, wh.tags(history)) if m}


def apply_ready(wh: Warehouse, history: str, drained: bool) -> list[int]:
    """Apply every complete batch of the log in ascending order; returns the batches applied."""
    if not wh.exists(CHANGES):
        return []
    changes = wh.read(CHANGES)
    units = changes.where(F.col("batch_id").isNotNull()).groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("rows")).orderBy("batch_id").collect()
    tags = [m for m in (UNIT_TAG.fullmatch(s.tag or "") for s in wh.snapshots(history)) if m]
    last, held = (int(tags[-1][1]), int(tags[-1][2])) if tags else (None, 0)
    old = [u for u in units if last is not None and u.batch_id <= last]
    rows = sum(u.rows for u in old)
    if rows != held:
        rebuilt = replay_batches(wh.read_first(history), changes.where(F.col("batch_id") <= last))
        wh.publish(history, rebuilt, tag=_unit_tag(last, rows))
    ready = [u for u in units if (last is None or u.batch_id > last) and (drained or u.batch_id < units[-1].batch_id)]
    if not ready:
        return []
    # One pass finds which batches opened and closed each version; the table after a batch is then a choice of versions.
    new = changes.where(F.col("batch_id").isin([u.batch_id for u in ready]))
    folder = f"{wh.root}/_staging/{history}/{_unit_tag(ready[0].batch_id, rows)}-{uuid.uuid4().hex[:8]}"
    versions_by_unit(wh.read(history), new, CUSTOMER_KEYS, "batch_id", "extracted_at", batch_order()).write.parquet(folder)
    versions = wh.spark.read.parquet(folder)
    for u in ready:
        rows += u.rows
        wh.publish(history, table_after(versions, u.batch_id), tag=_unit_tag(u.batch_id, rows))
    return [u.batch_id for u in ready]


def log_changes(wh: Warehouse, batch: DataFrame, epoch_id: int) -> None:
    tag = f"epoch{epoch_id:010d}"
    if tag not in wh.tags(CHANGES):
        wh.append(CHANGES, batch, tag=tag)


def start_batch_stream(spark: SparkSession, wh: Warehouse, changes: DataFrame, history: str, checkpoint: str,
                       available_now: bool = True) -> StreamingQuery:
    """Start the stream of change batches into the history table (which must already exist)."""
    if not wh.exists(CHANGES):
        wh.create_if_absent(CHANGES, changes.schema)

    def each(df: DataFrame, epoch_id: int) -> None:
        log_changes(wh, df, epoch_id)
        apply_ready(wh, history, drained=False)

    writer = changes.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 minutes")
    return writer.start()


def run_until_drained(spark: SparkSession, wh: Warehouse, changes: DataFrame, history: str, checkpoint: str
                      ) -> DataFrame:
    """Process all available change rows, then apply the batches left complete by the drained input."""
    query = start_batch_stream(spark, wh, changes, history, checkpoint)
    query.awaitTermination()
    apply_ready(wh, history, drained=True)
    return wh.read(history)
