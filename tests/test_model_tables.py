"""Model tables that are kept from run to run: what an upsert writes, whose report a view shows, and failed models."""

import pytest

from feedhouse import jobs
from feedhouse.operators.merge import MergeConflict
from feedhouse.plans.region_report import REPORT_VIEW_SQL
from feedhouse.runtime import new_run_folder
from feedhouse.sinks.warehouse import Warehouse
from feedhouse.sources.tables import read_table


def test_upsert_writes_only_the_parts_it_changes(spark):
    wh = Warehouse(spark, new_run_folder(spark, "models"), part_bytes=2000)
    first = spark.range(4000).selectExpr("id AS k", "id % 7 AS v").union(spark.sql("SELECT NULL, 1L"))
    jobs.upsert_into(wh, "dim", first, ["k"])
    jobs.upsert_into(wh, "dim", first.where("k < 1"), ["k"])
    parts = wh.layout("dim").parts
    assert parts > 5
    snapshots = len(wh.snapshots("dim"))
    jobs.upsert_into(wh, "dim", first.where("k IS NOT NULL"), ["k"])
    assert len(wh.snapshots("dim")) == snapshots  # nothing differs, nothing is written
    changes = spark.createDataFrame([(5, 99), (6, 6), (9999, 1), (None, 2)], "k int, v int")
    got = {tuple(r) for r in jobs.upsert_into(wh, "dim", changes, ["k"]).collect()}
    want = {tuple(r) for r in first.collect()} - {(5, 5)} | {(5, 99), (9999, 1), (None, 2)}
    assert got == want and wh.read("dim").count() == 4003
    written = spark.read.parquet(wh.snapshots("dim")[-1].path)
    assert wh.snapshots("dim")[-1].kind == "patch" and written.select("_part").distinct().count() <= 3
    with pytest.raises(MergeConflict):
        jobs.upsert_into(wh, "dim", spark.createDataFrame([(7, 0), (7, 0)], "k long, v long"), ["k"], collapse_repeats=False)


def test_each_warehouse_has_its_own_report(spark, sf0001):
    one, two = (Warehouse(spark, new_run_folder(spark, "report")) for _ in range(2))
    base = jobs.region_analytics_base(spark, sf0001)
    for wh, rows in ((one, base), (two, base.limit(0))):
        wh.publish("region_analytics_base", rows)
        wh.publish_view("region_analytics_report", REPORT_VIEW_SQL.format(base=wh.register("region_analytics_base")))
    assert spark.table(one.view_name("region_analytics_report")).count() > 0
    assert spark.table(two.view_name("region_analytics_report")).count() == spark.table("region_analytics_report").count() == 0
    one.publish("region_analytics_base", base.limit(0))
    assert spark.table(one.view_name("region_analytics_report")).count() == 0


def test_a_failed_model_is_logged(spark, sf0001):
    wh = jobs.new_warehouse(spark, sf0001, "refresh")
    wh.publish("raw_parts", read_table(spark, sf0001, "raw_parts").drop("p_brand"))
    status = jobs.refresh_models(wh)
    assert {m for m, s in status.items() if s != "SUCCESS"} == {"dim_part"}
    assert {(r["model"], r["status"] == "SUCCESS") for r in wh.read("model_refresh_log").collect()} == {(m, m != "dim_part") for m in status}
    assert not wh.exists("dim_part") and wh.exists("fact_lineitem")
