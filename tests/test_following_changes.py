"""Reports, ids and counts that follow changes, against full rebuilds, plain loops and reference SQL."""

import datetime as dt
import time
from collections import Counter

import pytest
from pyspark.sql import functions as F

from feedhouse import jobs
from feedhouse.plans import activity, audit, batches, file_history, order_star, region_report
from feedhouse.plans.batches import CUSTOMER_COLUMNS, replay_batches, replay_into
from feedhouse.plans.ingest import AUDIT_TABLE
from feedhouse.sinks.warehouse import Warehouse
from feedhouse.sources.tables import raw_seeds, read_table
from feedhouse.streaming import report_units
from feedhouse.streaming.failures import FailureLog
from feedhouse.streaming.file_units import start_file_stream
from feedhouse.streaming.sources import stream_table
from tests.helpers import assert_same, duck, rows_of_spark


@pytest.mark.parametrize("job, sql", [
    (jobs.overlapping_loads, audit.OVERLAPPING_LOADS_SQL),
    (jobs.active_customers, activity.ACTIVE_CUSTOMERS_SQL),
    (jobs.load_order_star, order_star.ORDER_STAR_SQL),
])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_jobs_equal_their_sql(spark, data_dir, job, sql, folder):
    root = f"{data_dir}/{folder}"
    assert_same(job(spark, root), duck(root), sql)


def test_customer_ids_last(spark, sf0001, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"), raw_seeds(sf0001))
    raw = [read_table(spark, sf0001, t) for t in ("raw_customers", "raw_orders", "customer_batches")]
    early = raw[2].where("batch_id <= 10")
    order_star.load_star(wh, raw[0], raw[1], early)
    first = rows_of_spark(wh.read(order_star.IDS).select("c_custkey", "customer_id"))
    step = rows_of_spark(order_star.load_star(wh, *raw))
    assert step == rows_of_spark(jobs.load_order_star(spark, sf0001))
    ids = rows_of_spark(wh.read(order_star.IDS).select("c_custkey", "customer_id"))
    assert not first - ids and sorted(i for _, i in ids) == list(range(1, len(ids) + 1))
    assert rows_of_spark(order_star.load_star(wh, *raw)) == step


def test_the_report_follows_every_batch(spark, sf0001, tmp_path):
    changes = read_table(spark, sf0001, "customer_batches")
    raw = {t: read_table(spark, sf0001, t) for t in ("raw_regions", "raw_nations", "raw_customers", "raw_orders", "raw_lineitems")}
    # Batches arrive in two parts, some rows of the early ones only with the second.
    ids = sorted(r[0] for r in changes.select("batch_id").distinct().collect())
    late = F.coalesce(F.col("batch_id").isin(ids[len(ids) // 4: len(ids) // 3]) & (F.col("c_custkey") % 2 == 0), F.lit(False)) | (F.col("batch_id") > 20)
    inbox, place = str(tmp_path / "inbox"), str(tmp_path / "wh")

    def follow():
        wh = Warehouse(spark, place, raw_seeds(sf0001))
        report_units.start_report_stream(wh, stream_table(spark, inbox), str(tmp_path / "progress")).awaitTermination()
        return wh

    changes.where(~late).write.parquet(f"{inbox}/part=1")
    follow()
    changes.where(late).write.parquet(f"{inbox}/part=2")
    wh = follow()
    got = rows_of_spark(wh.read(report_units.REPORTS))
    assert {row[0] for row in got} == set(ids)
    for batch_id in [*ids[::6], ids[-1]]:
        history = replay_batches(raw["raw_customers"], changes.where(F.col("batch_id") <= batch_id))
        want = region_report.region_report(region_report.region_analytics_base(*(history if t == "raw_customers" else df for t, df in raw.items())))
        assert Counter({row[1:]: n for row, n in got.items() if row[0] == batch_id}) == rows_of_spark(want)
    assert rows_of_spark(follow().read(report_units.REPORTS)) == got


def test_history_goes_on_across_a_new_column(spark, sf0001, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    raw, changes = read_table(spark, sf0001, "raw_customers"), read_table(spark, sf0001, "customer_batches")
    wh.publish("history", raw.drop("c_comment"))
    replay_into(wh, "history", changes.where("batch_id < 25").drop("c_comment"))
    before = wh.read("history").count()
    after = replay_into(wh, "history", changes.where("batch_id >= 25"))
    assert after.columns[-1] == "c_comment"
    assert after.where("start_date < '2025-01-01' AND c_comment IS NOT NULL").count() == 0
    plain = [c for c in CUSTOMER_COLUMNS if c != "c_comment"]
    assert not rows_of_spark(raw.select(*plain)) - rows_of_spark(after.where("c_comment IS NULL").select(*plain))
    # The last batch alone, once more, adds versions only for rows without a key.
    last = changes.where(F.col("batch_id") == batches.latest_batch(changes))
    again = replay_into(wh, "history", last)
    assert again.where("c_custkey IS NOT NULL").count() == after.where("c_custkey IS NOT NULL").count() 
    assert after.count() > before


def test_history_from_made_up_files(spark, sf0001, tmp_path):
    from tests.test_lasting_warehouse import NOON, _feeds, _landed

    [regions], _ = _feeds(spark, sf0001, 8)
    at = [NOON + dt.timedelta(minutes=i) for i in range(5)]
    landed = _landed(spark, ("@RAW_STAGE/regions/a", "h\n1,ONE,x\n2,TWO,\n,NONE,x\n"), ("@RAW_STAGE/regions/b", "h\n1,ONE,x\n1,ONE,w\n"),
                     ("@RAW_STAGE/regions/c", "h\n1,ONE,x\n2,TWO,\n,NONE,x\n"), ("@RAW_STAGE/regions/d", "h\n2,TWO,y\nbad,X,x\n"), ("@RAW_STAGE/regions/e", "h\n1,UNO,x\n"))
    wh = Warehouse(spark, str(tmp_path / "wh"))
    got = sorted(tuple(r) for r in file_history.publish_histories(wh, landed, [regions]).collect())
    assert got == [
        (8, ["1"], 1, at[0], at[1], 0, []), (8, ["1"], 2, at[1], at[4], 1, ["r_comment"]), (8, ["1"], 3, at[4], None, 4, ["r_name", "r_comment"]),
        (8, ["2"], 1, at[0], at[3], 0, []), (8, ["2"], 2, at[3], None, 3, ["r_comment"])]
    assert wh.read("raw_regions_history").where("current_flag").count() == 2
    assert wh.read("raw_regions_quarantine").count() == 1


def test_a_stream_that_dies_leaves_a_failed_row(spark, sf0001, tmp_path):
    from tests.test_lasting_warehouse import _feeds

    feeds, _ = _feeds(spark, sf0001, 8, 9)
    wh = Warehouse(spark, str(tmp_path / "wh"), raw_seeds(sf0001))
    log = FailureLog(wh, feeds)
    spark.streams.addListener(log)
    try:
        listing = stream_table(spark, f"{sf0001}/landed_files.parquet")
        broken = listing.withColumn("path", F.concat("path", F.raise_error(F.lit("made-up fault")).cast("string")))
        with pytest.raises(Exception, match="made-up fault"):
            start_file_stream(spark, wh, broken, feeds[0], str(tmp_path / "broken")).awaitTermination()
        start_file_stream(spark, wh, listing, feeds[1], str(tmp_path / "sound")).awaitTermination()
        for _ in range(100):
            if not log.running:
                break
            time.sleep(0.1)
    finally:
        spark.streams.removeListener(log)
    rows = wh.read(AUDIT_TABLE).collect()
    failed = [r for r in rows if r.status == "FAILED"]
    assert [r.feed_id for r in failed] == [8] and "made-up fault" in failed[0].error_message
    assert {r.feed_id for r in rows if r.status == "SUCCESS"} == {9}


def test_names_join_the_monthly_parts_only_after_the_orders_are_bitmaps(spark, sf0001):
    raw = [read_table(spark, sf0001, t) for t in ("raw_orders", "raw_customers", "raw_nations", "raw_regions")]
    plan = activity.monthly_parts(*raw)._jdf.queryExecution().optimizedPlan().toString()
    built = [line.split("Aggregate [", 1)[1] for line in plan.splitlines() if "bitmap_construct_agg" in line]
    assert any(line.startswith("c_nationkey") for line in built)


def test_versions_that_change_no_figure_do_not_meet_the_orders(spark, sf0001):
    from feedhouse.plans import report_history

    raw = read_table(spark, sf0001, "raw_customers").where("current_flag AND c_custkey IS NOT NULL").limit(1)
    # One customer's made-up versions: only the phone number changes with batches 1 and 2, the name with batch 3.
    units = spark.createDataFrame([(None, 1, "A"), (1, 2, "A"), (2, 3, "A"), (3, None, "B")], "_from_unit bigint, _to_unit bigint, c_name string")
    versions = raw.drop("c_name").withColumn("c_nationkey", F.lit(1).cast("bigint")).crossJoin(units)
    places = report_history.places(*(read_table(spark, sf0001, t) for t in ("raw_nations", "raw_regions"))).where("n_nationkey = 1").limit(1)
    events = report_history.customer_events(versions, places)
    assert sorted((r.batch_id, r.customer_name, r.rows) for r in events.collect()) == [(report_history.BEFORE, "A", 1), (3, "A", -1), (3, "B", 1)]
