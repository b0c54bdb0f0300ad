"""Keeping the regional sales report current while customer changes stream in.

Every micro-batch of change rows is logged, and the history and the report are brought forward from the state before the
earliest change batch it touches. So it does not matter whether a change batch arrives whole, in pieces, late or again:
the report of each batch always follows from all of its rows.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedhouse.operators.history import FROM_UNIT, OPEN_END, TO_UNIT, versions_by_unit
from feedhouse.plans.batches import CUSTOMER_KEYS, batch_order
from feedhouse.plans.region_report import region_analytics_base
from feedhouse.plans.report_history import order_totals, report_by_batch
from feedhouse.sinks.warehouse import Warehouse
from feedhouse.streaming.batch_units import CHANGES, log_changes

HISTORY, REPORTS, TOTALS, BASE = "customer_history", "region_report_by_batch", "order_totals", "region_analytics_base"
THROUGH = re.compile(r"through(\d+)-epoch\d+")
RAW = ("raw_regions", "raw_nations", "raw_orders", "raw_lineitems")


def state_before(wh: Warehouse, batch_id: int) -> tuple[str, int | None]:
    """The newest history that holds only earlier change batches: its tag, and the last batch it holds."""
    found = [(s.tag, int(m[1])) for s in wh.snapshots(HISTORY) if (m := THROUGH.fullmatch(s.tag or ""))]
    return next(((tag, last) for tag, last in reversed(found) if last < batch_id), ("initial", None))


def bring_forward(wh: Warehouse, rows: DataFrame, number: int) -> None:
    """Apply a micro-batch of change rows to the history, the report's base table and the report of each batch."""
    epoch = f"epoch{number:010d}"
    log_changes(wh, rows, number)
    earliest = rows.agg(F.min("batch_id")).first()[0]
    if earliest is None or epoch in wh.tags(REPORTS):
        return
    tag, held = state_before(wh, earliest)
    changes = wh.read(CHANGES)
    changes = changes if held is None else changes.where(F.col("batch_id") > held)
    batch_ids = [r[0] for r in changes.select("batch_id").distinct().orderBy("batch_id").collect()]
    versions = versions_by_unit(wh.read(HISTORY, tag=tag), changes, CUSTOMER_KEYS, "batch_id", "extracted_at", batch_order())
    regions, nations, orders, lineitems = (wh.read(t) for t in RAW)
    if not wh.exists(TOTALS):
        wh.publish(TOTALS, order_totals(orders, lineitems))
    through = f"through{batch_ids[-1]}-{epoch}"
    if through not in wh.tags(HISTORY):
        wh.publish(HISTORY, versions.drop(FROM_UNIT, TO_UNIT, OPEN_END), tag=through)
    wh.publish(BASE, region_analytics_base(regions, nations, wh.read(HISTORY), orders, lineitems), tag=epoch)
    report = report_by_batch(versions, batch_ids, wh.read(TOTALS), nations, regions)
    if wh.exists(REPORTS) and held is not None:
        report = wh.read(REPORTS).where(F.col("batch_id") <= held).unionByName(report)
    wh.publish(REPORTS, report, tag=epoch)


def start_report_stream(wh: Warehouse, changes: DataFrame, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start following streamed change batches, from the raw customer table on."""
    if not wh.exists(HISTORY):
        wh.publish(HISTORY, wh.read("raw_customers"), tag="initial")
    writer = changes.writeStream.foreachBatch(lambda df, number: bring_forward(wh, df, number))
    writer = writer.option("checkpointLocation", checkpoint).queryName("regional report")
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 minutes")).start()
