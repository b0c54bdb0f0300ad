"""Runnable jobs: each takes a session and the folder holding the input tables.

A job reads ``<root>/<table>.parquet``, runs one model, merge or load, writes
what it must into a fresh warehouse folder under the session's shared scratch
space (``spark.checkpoint.dir``), and returns its result as a DataFrame. Loads,
ingestion, the refresh and the streams take a ``warehouse`` location instead, to
build up tables there from call to call and to resume after a stop.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedhouse.functions.tracking import TRACKING_COLUMNS, ts_literal
from feedhouse.operators import keys as surrogate
from feedhouse.operators import update
from feedhouse.operators.merge import upsert
from feedhouse.operators.repair import repair_versions
from feedhouse.plans import activity, audit, batches, changes, erasure, file_history, files, ingest, models, order_star, \
    quality, reconcile, region_report, schedule
from feedhouse.runtime import new_run_folder, shared_scratch
from feedhouse.sinks.warehouse import Warehouse
from feedhouse.streaming import batch_units, file_units, report_units, stage_units
from feedhouse.streaming.sources import stream_table
from feedhouse.sources.feeds import Feed, feed_by_id, load_feeds
from feedhouse.sources.landed import parse_feed
from feedhouse.sources.tables import RAW_TABLES, raw_seeds, read_table, table_path

log = logging.getLogger(__name__)

# Moment used by the point-in-time jobs unless one is given: the start of the
# change-batch window, when part of the tracked history was already closed.
DEFAULT_AT = "2025-06-01 00:00:00"
# Later moment that the report's changes run to unless one is given: after the change-batch window.
DEFAULT_LATER = "2025-12-01 00:00:00"


def new_warehouse(spark: SparkSession, root: str, label: str, location: str | None = None) -> Warehouse:
    """The warehouse at ``location``, or a fresh one; its raw tables start from the input tables, read in place."""
    return Warehouse(spark, location or new_run_folder(spark, label), seeds=raw_seeds(root))


def _raw(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, root, n) for n in names]


def upsert_into(wh: Warehouse, name: str, rows: DataFrame, keys: Sequence[str], collapse_repeats: bool = True) -> DataFrame:
    """Upsert ``rows`` into a model table on ``keys`` and publish the result.

    A first load into a table that does not exist yet is exactly the rows. A table that has outgrown one part is read
    and written only in the parts that the rows change.
    """
    if not wh.exists(name):
        wh.publish(name, rows)
        return wh.read(name)
    rows = rows.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in wh.schema(name).fields])
    layout = wh.layout(name)
    if layout is None or layout.keys != tuple(keys):
        target = wh.read(name)
        wh.publish(name, rows if target.isEmpty() else upsert(target, rows, keys, collapse_repeats=collapse_repeats), keys=keys)
        return wh.read(name)
    shared_scratch(wh.spark)
    rows = rows.checkpoint()
    # Rows without a key are inserted every time, and repeated keys may be a conflict even where no value differs.
    fresh = rows.subtract(wh.read(name)).unionByName(rows.where(layout.part() == layout.parts))
    touched = fresh.select(layout.part())
    if not collapse_repeats:
        touched = touched.union(rows.groupBy(*keys).count().where("count > 1").select(layout.part()))
    parts = sorted(r[0] for r in touched.distinct().collect())
    if parts:
        wh.patch(name, upsert(wh.read(name, parts), rows.where(layout.part().isin(parts)), keys, collapse_repeats=collapse_repeats))
    return wh.read(name)


# -- regional report -----------------------------------------------------------
def _region_inputs(spark: SparkSession, root: str) -> list[DataFrame]:
    return _raw(spark, root, "raw_regions", "raw_nations", "raw_customers", "raw_orders", "raw_lineitems")


def publish_region_report(wh: Warehouse, raw: Sequence[DataFrame]) -> DataFrame:
    """Replace the base table with a fresh build and publish the report view over it."""
    wh.publish("region_analytics_base", region_report.region_analytics_base(*raw))
    base = wh.register("region_analytics_base")
    return wh.publish_view("region_analytics_report", region_report.REPORT_VIEW_SQL.format(base=base))


def region_analytics_base(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the order-level base table of the regional report."""
    wh = new_warehouse(spark, root, "region-base")
    wh.publish("region_analytics_base", region_report.region_analytics_base(*_region_inputs(spark, root)))
    return wh.read("region_analytics_base")


def region_analytics_report(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the base table and read the regional report view over it."""
    wh = new_warehouse(spark, root, "region-report")
    return publish_region_report(wh, _region_inputs(spark, root))


def approx_region_report(spark: SparkSession, root: str) -> DataFrame:
    """The regional report with sketch-based distinct counts."""
    return region_report.approx_region_report(region_report.region_analytics_base(*_region_inputs(spark, root)))


def region_report_as_of(spark: SparkSession, root: str, at: dt.datetime | str = DEFAULT_AT) -> DataFrame:
    """The regional report as the raw tables stood at ``at``."""
    return region_report.region_report_as_of(*_region_inputs(spark, root), at)


def region_report_changes(spark: SparkSession, root: str, before: dt.datetime | str = DEFAULT_AT,
                          after: dt.datetime | str = DEFAULT_LATER) -> DataFrame:
    """How the regional report's revenue changed between two moments, by orders added, removed and revised."""
    return region_report.region_report_changes(*_region_inputs(spark, root), before, after)


# -- dimensions and facts ----------------------------------------------------------
def dim_customer(spark: SparkSession, root: str) -> DataFrame:
    """Upsert current customers with nation attributes into the customer dimension."""
    wh = new_warehouse(spark, root, "dim-customer")
    rows = models.dim_customer(*_raw(spark, root, "raw_customers", "raw_nations"))
    return upsert_into(wh, "dim_customer", rows, models.DIM_CUSTOMER_KEYS)


def dim_location(spark: SparkSession, root: str) -> DataFrame:
    """Upsert current nations with region attributes into the location dimension."""
    wh = new_warehouse(spark, root, "dim-location")
    rows = models.dim_location(*_raw(spark, root, "raw_nations", "raw_regions"))
    return upsert_into(wh, "dim_location", rows, models.DIM_LOCATION_KEYS)


def dim_part(spark: SparkSession, root: str, min_qty: int = 100) -> DataFrame:
    """Upsert current part and well-stocked supplier offer pairs into the part dimension."""
    wh = new_warehouse(spark, root, "dim-part")
    rows = models.dim_part(*_raw(spark, root, "raw_parts", "raw_partsupps"), min_qty=min_qty)
    return upsert_into(wh, "dim_part", rows, models.DIM_PART_KEYS)


def dim_supplier(spark: SparkSession, root: str, nation_key: int = 5) -> DataFrame:
    """Upsert the current suppliers of one nation into the supplier dimension."""
    wh = new_warehouse(spark, root, "dim-supplier")
    rows = models.dim_supplier(*_raw(spark, root, "raw_suppliers"), nation_key=nation_key)
    return upsert_into(wh, "dim_supplier", rows, models.DIM_SUPPLIER_KEYS)


def fact_lineitem(spark: SparkSession, root: str, date_from: str = "1995-01-01", date_to: str = "1995-12-31",
                  keys: Sequence[str] = models.FACT_LINEITEM_KEYS) -> DataFrame:
    """Upsert one year of current shipments into the line-item fact."""
    wh = new_warehouse(spark, root, "fact-lineitem")
    rows = models.fact_lineitem(*_raw(spark, root, "raw_lineitems"), date_from=date_from, date_to=date_to)
    return upsert_into(wh, "fact_lineitem", rows, keys, collapse_repeats=False)


class LengthViolation(ValueError):
    """A value is longer than its column's declared bound."""


def load_enriched_orders(wh: Warehouse, raw: Sequence[DataFrame]) -> DataFrame:
    """Create the declared enriched-orders table if absent, then upsert with declared lengths enforced.

    A value longer than its bound fails the write before it commits, so the
    table keeps its previous snapshot.
    """
    wh.create_if_absent("fact_customer_orders_enriched", models.enriched_orders_struct())
    bounds = {n: b for n, _, b in models.ENRICHED_ORDERS_SCHEMA if b is not None}
    rows = models.enforce_lengths(models.fact_customer_orders_enriched(*raw), bounds)
    try:
        return upsert_into(wh, "fact_customer_orders_enriched", rows, models.ENRICHED_ORDER_KEYS)
    except Exception as e:
        if models.LENGTH_VIOLATION in str(e):
            raise LengthViolation(models.LENGTH_VIOLATION) from e
        raise


def fact_customer_orders_enriched(spark: SparkSession, root: str) -> DataFrame:
    """Upsert every current order with customer, nation and region into the declared fact table.

    A value longer than its declared bound fails the run and leaves the table as it was.
    """
    wh = new_warehouse(spark, root, "fact-enriched")
    raw = _raw(spark, root, "raw_orders", "raw_customers", "raw_nations", "raw_regions")
    try:
        return load_enriched_orders(wh, raw)
    except LengthViolation:
        return wh.read("fact_customer_orders_enriched")


def fact_customer_total_orders(spark: SparkSession, root: str, date_from: str = "1992-01-01",
                               date_to: str = "1992-12-31") -> DataFrame:
    """Truncate and reload the per-customer order totals for a date range."""
    wh = new_warehouse(spark, root, "fact-total-orders")
    rows = models.fact_customer_total_orders(*_raw(spark, root, "raw_customers", "raw_orders"),
                                             date_from=date_from, date_to=date_to)
    return reload_into(wh, "fact_customer_total_orders", rows)


def reload_into(wh: Warehouse, name: str, rows: DataFrame) -> DataFrame:
    """Replace every row of a table, keeping its schema; readers see only a finished snapshot."""
    if not wh.exists(name):
        wh.publish(name, rows)
        return wh.read(name)
    schema = wh.schema(name)
    wh.publish(name, rows.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields]))
    return wh.read(name)


# -- customer change batches ------------------------------------------------------------
def _customers_and_batches(spark: SparkSession, root: str) -> list[DataFrame]:
    return _raw(spark, root, "raw_customers", "customer_batches")


def merge_upsert_batch(spark: SparkSession, root: str, batch_id: int | None = None) -> DataFrame:
    """Type 1 upsert of one change batch (the latest by default) into the current customers."""
    return batches.merge_batch(*_customers_and_batches(spark, root), "UPSERT", batch_id)


def merge_full_batch(spark: SparkSession, root: str, batch_id: int | None = None, as_of=None) -> DataFrame:
    """FULL-mode merge of one change batch into the tracked customer table."""
    return batches.merge_batch(*_customers_and_batches(spark, root), "FULL", batch_id, as_of)


def merge_incremental_batch(spark: SparkSession, root: str, batch_id: int | None = None, as_of=None) -> DataFrame:
    """INCREMENTAL-mode merge of one change batch into the tracked customer table."""
    return batches.merge_batch(*_customers_and_batches(spark, root), "INCREMENTAL", batch_id, as_of)


def merge_bulk_batch(spark: SparkSession, root: str, batch_id: int | None = None, as_of=None) -> DataFrame:
    """BULK-mode merge of one change batch into the tracked customer table."""
    return batches.merge_batch(*_customers_and_batches(spark, root), "BULK", batch_id, as_of)


def merge_append_batch(spark: SparkSession, root: str, batch_id: int | None = None, as_of=None) -> DataFrame:
    """APPEND-mode load of one change batch: every batch row becomes a current row."""
    return batches.merge_batch(*_customers_and_batches(spark, root), "APPEND", batch_id, as_of)


def merge_scd2(spark: SparkSession, root: str, batch_id: int | None = None, as_of=None) -> DataFrame:
    """True Type 2 merge of one change batch into the tracked customer table."""
    return batches.merge_batch(*_customers_and_batches(spark, root), "TYPE2", batch_id, as_of)


def scd2_replay_batches(spark: SparkSession, root: str) -> DataFrame:
    """Replay every change batch in order through the Type 2 merge and publish the history."""
    wh = new_warehouse(spark, root, "customer-history")
    wh.publish("customer_history", batches.replay_batches(*_customers_and_batches(spark, root)))
    return wh.read("customer_history")


def change_summary_per_batch(spark: SparkSession, root: str) -> DataFrame:
    """Per change batch, how its rows fared during the Type 2 replay."""
    return batches.batch_change_summary(*_customers_and_batches(spark, root))


def dim_customer_history(spark: SparkSession, root: str) -> DataFrame:
    """Write the Type 2 customer dimension: every replayed version with nation attributes."""
    wh = new_warehouse(spark, root, "dim-customer-history")
    wh.publish("customer_history", batches.replay_batches(*_customers_and_batches(spark, root)))
    rows = models.dim_customer_history(wh.read("customer_history"), read_table(spark, root, "raw_nations"))
    wh.publish("dim_customer_history", rows)
    return wh.read("dim_customer_history")


def customer_snapshot_as_of(spark: SparkSession, root: str, at: dt.datetime | str = DEFAULT_AT) -> DataFrame:
    """The customer rows valid at ``at``."""
    return batches.customer_snapshot_as_of(read_table(spark, root, "raw_customers"), at)


def orders_with_customer_as_loaded(spark: SparkSession, root: str) -> DataFrame:
    """Each current order with the customer version valid when the order was loaded."""
    return batches.orders_with_customer_as_loaded(*_raw(spark, root, "raw_orders", "raw_customers"))


def repair_customer_history(spark: SparkSession, root: str) -> DataFrame:
    """Publish the customer table with one unbroken chain of versions per customer; quarantine rows without a key."""
    wh = new_warehouse(spark, root, "repair-customers")
    damaged = wh.read("raw_customers")
    values = [c for c in damaged.columns if c not in ("c_custkey", *TRACKING_COLUMNS)]
    wh.publish("quarantine_customers", damaged.where("c_custkey IS NULL"))
    wh.publish("raw_customers", repair_versions(damaged, "c_custkey", values))
    return wh.read("raw_customers")


def assign_surrogate_keys(spark: SparkSession, root: str, start: int = 1) -> DataFrame:
    """Number every change-batch row from ``start`` in batch, time, key and value order."""
    rows = read_table(spark, root, "customer_batches")
    order = [F.col(c).asc_nulls_first() for c in rows.columns]
    return surrogate.assign_surrogate_keys(rows, order, start=start)


def update_where(spark: SparkSession, root: str, feed_ids: Sequence[int] = (13, 14), as_of=None) -> DataFrame:
    """Deactivate chosen feeds in the feed control table and publish it as a new snapshot."""
    wh = Warehouse(spark, new_run_folder(spark, "feed-headers"),
                   seeds={"feed_headers": table_path(root, "feed_headers")})
    headers = wh.read("feed_headers")
    if as_of is None:
        as_of = headers.agg(F.max("updated_at")).first()[0]
    changed = update.update_where(
        headers, F.col("feed_id").isin(list(feed_ids)),
        {"is_active": F.lit(False), "updated_at": ts_literal(as_of)},
    )
    wh.publish("feed_headers", changed)
    return wh.read("feed_headers")


# -- checks and rankings ------------------------------------------------------------
def _raw_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, root, name) for name in RAW_TABLES}


def top_suppliers_by_revenue(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The k suppliers with the greatest revenue over current line items."""
    return quality.top_suppliers_by_revenue(*_raw(spark, root, "raw_lineitems", "raw_suppliers"), k=k)


def orphan_keys(spark: SparkSession, root: str) -> DataFrame:
    """Per raw-layer relation, child rows that point to no current parent."""
    return quality.orphan_keys(_raw_tables(spark, root))


def raw_key_profile(spark: SparkSession, root: str) -> DataFrame:
    """Key health of every tracked raw table."""
    return quality.raw_key_profile(_raw_tables(spark, root))


# -- landed files and loads ------------------------------------------------------------
def _control(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return tuple(_raw(spark, root, "feed_headers", "feed_columns", "landed_files"))


def _feed(spark: SparkSession, root: str, feed_id: int) -> tuple[Feed, DataFrame]:
    headers, columns, landed = _control(spark, root)
    return feed_by_id(headers, columns, feed_id), landed


def default_as_of(landed: DataFrame) -> dt.datetime:
    """Load time used unless one is given: when the newest listed file landed."""
    return landed.agg(F.max("landed_at")).first()[0]


def parse_landed_file(spark: SparkSession, root: str, feed_id: int = 1) -> DataFrame:
    """Parse one feed's landed files into typed rows; quarantine rejects and count per file."""
    feed, landed = _feed(spark, root, feed_id)
    wh = new_warehouse(spark, root, f"parse-feed{feed_id}")
    parsed = parse_feed(landed, feed)
    wh.publish(f"quarantine_feed{feed_id}", parsed.rejected)
    wh.publish(f"file_counts_feed{feed_id}", parsed.file_counts)
    return parsed.accepted.select("path", *[c.name for c in feed.columns])


def _load(spark: SparkSession, root: str, feed_id: int, as_of, label: str, warehouse: str | None) -> DataFrame:
    feed, landed = _feed(spark, root, feed_id)
    as_of = default_as_of(landed) if as_of is None else as_of
    wh = new_warehouse(spark, root, label, warehouse)
    landed = wh.read("landed_files")
    published = ingest.run_tag(as_of, feed.feed_id) in wh.tags(feed.table)
    (ingest.apply_once if published else ingest.run_feed)(spark, wh, landed, feed, as_of)
    return wh.read(feed.table) if wh.exists(feed.table) else spark.createDataFrame([], ingest.mapping_schema(feed))


def load_full(spark: SparkSession, root: str, feed_id: int = 1, as_of=None, warehouse: str | None = None) -> DataFrame:
    """FULL load of one feed (customers by default); returns the destination afterwards."""
    return _load(spark, root, feed_id, as_of, "load-full", warehouse)


def load_incremental(spark: SparkSession, root: str, feed_id: int = 2, as_of=None, warehouse: str | None = None) -> DataFrame:
    """INCREMENTAL load of one feed (orders by default); returns the destination afterwards."""
    return _load(spark, root, feed_id, as_of, "load-incremental", warehouse)


def load_bulk(spark: SparkSession, root: str, feed_id: int = 3, as_of=None, warehouse: str | None = None) -> DataFrame:
    """BULK load of one feed (line items by default); returns the destination afterwards."""
    return _load(spark, root, feed_id, as_of, "load-bulk", warehouse)


def load_append(spark: SparkSession, root: str, feed_id: int = 16, as_of=None, warehouse: str | None = None) -> DataFrame:
    """APPEND load of one feed (orders by date by default); returns the destination afterwards."""
    return _load(spark, root, feed_id, as_of, "load-append", warehouse)


def ingest_active_feeds(spark: SparkSession, root: str, as_of=None, warehouse: str | None = None) -> DataFrame:
    """Run every active feed by its mode and return the audit rows of the run."""
    headers, columns, landed = _control(spark, root)
    as_of = default_as_of(landed) if as_of is None else as_of
    wh = new_warehouse(spark, root, "ingest", warehouse)
    landed = wh.read("landed_files")
    return ingest.ingest_feeds(spark, wh, landed, load_feeds(headers, columns), as_of)


def scheduled_ingest(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Ingest once for every day on which files landed, each run on top of the last, and report every table after its turn."""
    headers, columns, landed = _control(spark, root)
    wh = new_warehouse(spark, root, "scheduled", warehouse)
    landed = wh.read("landed_files")
    return schedule.run_schedule(wh, landed, load_feeds(headers, columns), schedule.landing_days(landed))


def erase_customers(spark: SparkSession, root: str, customer_keys: Sequence[int] | None = None, warehouse: str | None = None) -> DataFrame:
    """Erase customers (by default those with closed rows only) from tables and landed files, so that no later load brings them back."""
    headers, columns, _ = _control(spark, root)
    erased = None if customer_keys is None else spark.createDataFrame([(k,) for k in customer_keys], "customer bigint")
    return erasure.erase_customers(new_warehouse(spark, root, "erase-customers", warehouse), load_feeds(headers, columns), erased)


def publish_table_changes(spark: SparkSession, root: str, as_of=None, warehouse: str | None = None) -> DataFrame:
    """Run the ingestion and publish every table row that it inserted, overwrote or closed."""
    headers, columns, landed = _control(spark, root)
    as_of = default_as_of(landed) if as_of is None else as_of
    wh = new_warehouse(spark, root, "table-changes", warehouse)
    landed = wh.read("landed_files")
    return changes.ingest_and_publish_changes(wh, landed, load_feeds(headers, columns), as_of)


def refresh_models(wh: Warehouse) -> dict[str, str]:
    """Rebuild every dimension and fact from the warehouse's raw tables; returns and logs each model's status.

    A model that fails keeps its last rows and stops no other; ``model_refresh_log`` tells which one and why.
    """
    raw = {t: wh.read(t) for t in RAW_TABLES}
    steps = {
        "dim_customer": lambda: upsert_into(wh, "dim_customer", models.dim_customer(
            raw["raw_customers"], raw["raw_nations"]), models.DIM_CUSTOMER_KEYS),
        "dim_location": lambda: upsert_into(wh, "dim_location", models.dim_location(
            raw["raw_nations"], raw["raw_regions"]), models.DIM_LOCATION_KEYS),
        "dim_part": lambda: upsert_into(wh, "dim_part", models.dim_part(
            raw["raw_parts"], raw["raw_partsupps"]), models.DIM_PART_KEYS),
        "dim_supplier": lambda: upsert_into(wh, "dim_supplier", models.dim_supplier(
            raw["raw_suppliers"]), models.DIM_SUPPLIER_KEYS),
        "fact_lineitem": lambda: upsert_into(wh, "fact_lineitem", models.fact_lineitem(
            raw["raw_lineitems"]), models.FACT_LINEITEM_KEYS, collapse_repeats=False),
        "fact_customer_orders_enriched": lambda: load_enriched_orders(
            wh, [raw["raw_orders"], raw["raw_customers"], raw["raw_nations"], raw["raw_regions"]]),
        "fact_customer_total_orders": lambda: reload_into(wh, "fact_customer_total_orders",
                                                          models.fact_customer_total_orders(
                                                              raw["raw_customers"], raw["raw_orders"])),
    }
    status = {}
    for name, step in steps.items():
        try:
            step()
            status[name] = "SUCCESS"
        except Exception as e:  # a failed model does not stop the report
            log.warning("model %s failed: %s", name, e)
            status[name] = f"FAILED: {e}"
    now = dt.datetime.now()
    wh.append("model_refresh_log", wh.spark.createDataFrame([(now, *x) for x in status.items()], "refreshed_at timestamp_ntz, model string, status string"))
    return status


def warehouse_refresh(spark: SparkSession, root: str, as_of=None, warehouse: str | None = None) -> DataFrame:
    """Ingest all active feeds, rebuild every model, and publish the regional report."""
    headers, columns, landed = _control(spark, root)
    as_of = default_as_of(landed) if as_of is None else as_of
    wh = new_warehouse(spark, root, "refresh", warehouse)
    landed = wh.read("landed_files")
    ingest.ingest_feeds(spark, wh, landed, load_feeds(headers, columns), as_of)
    refresh_models(wh)
    return publish_region_report(wh, [wh.read(t) for t in ("raw_regions", "raw_nations", "raw_customers",
                                                           "raw_orders", "raw_lineitems")])


def landed_file_counts(spark: SparkSession, root: str) -> DataFrame:
    """Records read, accepted and rejected per landed file and active feed."""
    headers, columns, landed = _control(spark, root)
    return files.landed_file_counts(landed, load_feeds(headers, columns))


def quarantined_records(spark: SparkSession, root: str) -> DataFrame:
    """Publish every record that an active feed cannot load, with its file, text and reason."""
    headers, columns, landed = _control(spark, root)
    wh = new_warehouse(spark, root, "quarantine")
    wh.publish("quarantined_records", files.quarantined_records(landed, load_feeds(headers, columns)))
    return wh.read("quarantined_records")


def reconcile_raw_with_files(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Per feed, how the keys delivered in its files stand in its raw table."""
    headers, columns, landed = _control(spark, root)
    return reconcile.reconcile_raw_with_files(
        new_warehouse(spark, root, "reconcile", warehouse), landed, load_feeds(headers, columns))


def history_from_files(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the history of every keyed table from its landed files alone."""
    headers, columns, landed = _control(spark, root)
    return file_history.publish_histories(new_warehouse(spark, root, "file-history"), landed, load_feeds(headers, columns))


def audit_summary(spark: SparkSession, root: str) -> DataFrame:
    """Runs, failures, rows loaded and rows rejected per feed and day, from the audit log."""
    return audit.audit_summary(read_table(spark, root, "ingestion_log"))


def overlapping_loads(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of successful runs that loaded one table at the same time, from the audit log."""
    return audit.overlapping_loads(read_table(spark, root, "ingestion_log"))


def active_customers(spark: SparkSession, root: str) -> DataFrame:
    """Distinct and new buying customers per month and area, counted from stored monthly parts."""
    wh = new_warehouse(spark, root, "active-customers")
    return activity.publish_activity(wh, *_raw(spark, root, "raw_orders", "raw_customers", "raw_nations", "raw_regions"))


def load_order_star(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Load the order star, whose customers keep their integer ids; returns orders and value per id."""
    wh = new_warehouse(spark, root, "order-star", warehouse)
    return order_star.load_star(wh, *_raw(spark, root, "raw_customers", "raw_orders", "customer_batches"))


def feed_outages(spark: SparkSession, root: str) -> DataFrame:
    """Each feed's unbroken series of failed runs and when it recovered, from the audit log."""
    return audit.feed_outages(read_table(spark, root, "ingestion_log"))


def redelivered_files(spark: SparkSession, root: str) -> DataFrame:
    """Landed files whose bytes repeat an earlier file under another path."""
    return files.redelivered_files(read_table(spark, root, "landed_files"))


# -- streams ---------------------------------------------------------------------
def stream_ingest(spark: SparkSession, root: str, feed_id: int = 1, warehouse: str | None = None) -> DataFrame:
    """Stream landed files into one feed's destination, one file per unit, exactly once."""
    headers, columns, _ = _control(spark, root)
    feed = feed_by_id(headers, columns, feed_id)
    wh = new_warehouse(spark, root, f"stream-feed{feed_id}", warehouse)
    landed = stream_table(spark, table_path(root, "landed_files"))
    query = file_units.start_file_stream(spark, wh, landed, feed, f"{wh.root}/_checkpoints/feed{feed_id}")
    query.awaitTermination()
    return wh.read(feed.table) if wh.exists(feed.table) else spark.createDataFrame([], ingest.mapping_schema(feed))


def stream_append_order_status(spark: SparkSession, root: str, feed_id: int = 9, warehouse: str | None = None) -> DataFrame:
    """Stream the order-status APPEND feed: each landed file appended whole or not at all."""
    return stream_ingest(spark, root, feed_id, warehouse)


def stream_landed_listing(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Load every landed file into the table of every active feed that picks it up; one row per file and feed."""
    headers, columns, _ = _control(spark, root)
    wh = new_warehouse(spark, root, "stage-stream", warehouse)
    listing = stream_table(spark, table_path(root, "landed_files"))
    stage_units.start_stage_stream(wh, listing, load_feeds(headers, columns), f"{wh.root}/_checkpoints/stages").awaitTermination()
    return stage_units.loaded_units(wh)


def keep_region_report_current(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Follow the customer change batches with the regional report; returns the report after every batch."""
    wh = new_warehouse(spark, root, "report-stream", warehouse)
    changes = stream_table(spark, table_path(root, "customer_batches"))
    report_units.start_report_stream(wh, changes, f"{wh.root}/_checkpoints/report").awaitTermination()
    wh.publish_view("region_analytics_report", region_report.REPORT_VIEW_SQL.format(base=wh.register(report_units.BASE)))
    return wh.read(report_units.REPORTS)


def stream_scd2_customers(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Stream change batches into the customer history through the Type 2 merge."""
    wh = new_warehouse(spark, root, "stream-history", warehouse)
    if not wh.exists("customer_history"):
        wh.publish("customer_history", read_table(spark, root, "raw_customers"), tag="initial")
    changes = stream_table(spark, table_path(root, "customer_batches"))
    return batch_units.run_until_drained(spark, wh, changes, "customer_history", f"{wh.root}/_checkpoints/batches")
