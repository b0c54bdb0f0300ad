"""Jobs end to end: second runs, key laws, redelivery, reruns and plan shape."""

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from feedhouse import jobs
from feedhouse.operators.keys import assign_surrogate_keys
from feedhouse.plans import ingest, models, region_report
from feedhouse.sources.feeds import load_feeds
from feedhouse.sources.tables import read_table


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_second_upsert_changes_nothing(spark, sf001):
    wh = jobs.new_warehouse(spark, sf001, "twice")
    raw = read_table(spark, sf001, "raw_parts"), read_table(spark, sf001, "raw_partsupps")
    once = _rows(jobs.upsert_into(wh, "dim_part", models.dim_part(*raw), models.DIM_PART_KEYS))
    twice = _rows(jobs.upsert_into(wh, "dim_part", models.dim_part(*raw), models.DIM_PART_KEYS))
    assert once == twice


def test_upsert_keeps_rows_that_leave_the_filter(spark, sf001):
    wh = jobs.new_warehouse(spark, sf001, "suppliers")
    suppliers = read_table(spark, sf001, "raw_suppliers")
    first = _rows(jobs.upsert_into(wh, "dim_supplier", models.dim_supplier(suppliers, 5), ["s_suppkey"]))
    moved = suppliers.withColumn("s_nationkey", F.lit(7).cast("bigint"))
    after = _rows(jobs.upsert_into(wh, "dim_supplier", models.dim_supplier(moved, 5), ["s_suppkey"]))
    assert after == first


def test_surrogate_keys_are_consecutive_and_ordered(spark, sf001):
    rows = read_table(spark, sf001, "customer_batches")
    order = [F.col(c).asc_nulls_first() for c in rows.columns]
    out = assign_surrogate_keys(rows, order, start=101, partitions=5).collect()
    ids = sorted(r.row_id for r in out)
    assert ids == list(range(101, 101 + len(out)))
    by_id = [tuple(r)[1:] for r in sorted(out, key=lambda r: r.row_id)]
    key = [(r[0], r[1], *[(v is not None, v) for v in r[2:]]) for r in by_id]
    assert key == sorted(key)


def test_landed_counts_add_up(spark, sf001):
    counts = jobs.landed_file_counts(spark, sf001).collect()
    assert counts
    for r in counts:
        assert r.records == r.accepted + r.rejected
        assert not (r.file_rejected and r.records)


def test_ingest_rerun_skips_published_feeds(spark, sf0001):
    headers, columns, landed = jobs._control(spark, sf0001)
    feeds = load_feeds(headers, columns)
    as_of = jobs.default_as_of(landed)
    wh = jobs.new_warehouse(spark, sf0001, "rerun")
    first = ingest.ingest_feeds(spark, wh, landed, feeds, as_of).collect()
    tables = {f.table: wh.read(f.table).count() for f in feeds if f.active and wh.exists(f.table)}
    again = ingest.ingest_feeds(spark, wh, landed, feeds, as_of).collect()
    assert sorted(tuple(r) for r in again) == sorted(tuple(r) for r in first)
    assert {t: wh.read(t).count() for t in tables} == tables
    statuses = {r.feed_id: r.status for r in first}
    assert 11 not in statuses  # an unknown load type is skipped and logged nowhere
    assert 13 not in statuses and 14 not in statuses  # inactive feeds are not selected
    assert statuses[12] == "FAILED"  # no column mapping; later feeds still ran
    assert len({r.log_id for r in first}) == len(first)


def test_update_where_is_idempotent(spark, sf001):
    once = _rows(jobs.update_where(spark, sf001))
    rows = {r[0]: r for r in once}
    assert rows[13][11] is False and rows[14][11] is False
    assert once == _rows(jobs.update_where(spark, sf001))


def test_region_plan_shape(spark, sf001):
    raw = [read_table(spark, sf001, t) for t in
           ("raw_regions", "raw_nations", "raw_customers", "raw_orders", "raw_lineitems")]
    plan = region_report.region_analytics_base(*raw)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan
    assert "PushedFilters: [IsNotNull(current_flag), EqualTo(current_flag,true)" in plan
    assert "BroadcastHashJoin" in plan


def test_ingest_resumes_after_a_stop(spark, sf0001):
    headers, columns, landed = jobs._control(spark, sf0001)
    feeds = load_feeds(headers, columns)
    as_of = jobs.default_as_of(landed)
    wh = jobs.new_warehouse(spark, sf0001, "resume")
    first = next(f for f in feeds if f.feed_id == 8)
    # A stop after the first feed was published but before the run's audit rows were written.
    ingest.attempt_feed(spark, wh, landed, first, as_of, ingest.run_tag(as_of, first.feed_id))
    snapshots_before = len(wh.snapshots(first.table))
    rows = {r.feed_id: r for r in ingest.ingest_feeds(spark, wh, landed, feeds, as_of).collect()}
    assert len(wh.snapshots(first.table)) == snapshots_before
    assert rows[8].status == "SUCCESS" and rows[8].destination_count == wh.read(first.table).count()
    assert as_of < rows[8].started_at < rows[8].ended_at
    assert sorted(r.log_id for r in rows.values()) == list(range(1, len(rows) + 1))


def test_a_load_without_broadcast_joins_is_the_same(spark, sf0001):
    headers, columns, landed = jobs._control(spark, sf0001)
    feed = next(f for f in load_feeds(headers, columns) if f.feed_id == 1)
    as_of = jobs.default_as_of(landed)
    small, large = jobs.new_warehouse(spark, sf0001, "small"), jobs.new_warehouse(spark, sf0001, "large")
    ingest.load_feed(spark, small, landed, feed, as_of)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        ingest.load_feed(spark, large, landed, feed, as_of)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert _rows(small.read(feed.table)) == _rows(large.read(feed.table))


def test_report_view_follows_its_base(spark, sf0001):
    wh = jobs.new_warehouse(spark, sf0001, "live-view")
    raw = jobs._region_inputs(spark, sf0001)
    assert jobs.publish_region_report(wh, raw).count() > 0
    wh.publish("region_analytics_base", wh.read("region_analytics_base").limit(0))
    assert spark.table("region_analytics_report").count() == 0


def test_loads_build_up_one_warehouse(spark, sf0001, tmp_path):
    place = str(tmp_path / "warehouse")
    first = _rows(jobs.load_append(spark, sf0001, warehouse=place))
    assert first
    assert _rows(jobs.load_append(spark, sf0001, warehouse=place)) == first
    # A later run appends every record of every file again.
    later = dt.datetime(2030, 1, 1)
    again = _rows(jobs.load_append(spark, sf0001, as_of=later, warehouse=place))
    assert again - first == Counter({(*row[:10], later, None): n for row, n in first.items()})
    assert _rows(jobs.load_full(spark, sf0001, feed_id=8, warehouse=place))
    log = jobs.new_warehouse(spark, sf0001, "", place).read(ingest.AUDIT_TABLE).collect()
    assert sorted((r.log_id, r.feed_id, r.status) for r in log) == [(1, 16, "SUCCESS"), (2, 16, "SUCCESS"), (3, 8, "SUCCESS")]


def test_a_file_stream_resumes_in_its_warehouse(spark, sf0001, tmp_path):
    place = str(tmp_path / "warehouse")
    first = _rows(jobs.stream_ingest(spark, sf0001, feed_id=8, warehouse=place))
    runs = jobs.new_warehouse(spark, sf0001, "", place).read(ingest.AUDIT_TABLE).count()
    assert first and runs
    assert _rows(jobs.stream_ingest(spark, sf0001, feed_id=8, warehouse=place)) == first
    assert jobs.new_warehouse(spark, sf0001, "", place).read(ingest.AUDIT_TABLE).count() == runs
