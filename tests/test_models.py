"""Model laws: sketch accuracy, history dimension, declared lengths, first loads."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from feedhouse import jobs
from feedhouse.plans import batches, models, region_report
from feedhouse.sources.tables import read_table

RAW = ("raw_regions", "raw_nations", "raw_customers", "raw_orders", "raw_lineitems")


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_approx_report_is_close_and_exact_when_small(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    base = region_report.region_analytics_base(*[read_table(spark, root, t) for t in RAW])
    exact = {(r.region_name, r.nation_name): r for r in region_report.region_report(base).collect()}
    approx = {(r.region_name, r.nation_name): r for r in region_report.approx_region_report(base).collect()}
    assert set(exact) == set(approx)
    for k, e in exact.items():
        a = approx[k]
        for field in ("total_customers", "total_orders"):
            want, got = e[field], a[field]
            if want <= 100:
                assert got == want, (k, field)
            else:
                assert abs(got - want) <= 0.05 * want, (k, field)
        assert (a.total_revenue, a.total_quantity, a.total_extendedprice) == (
            e.total_revenue, e.total_quantity, e.total_extendedprice)


def test_history_dimension_current_rows_equal_customer_dimension(spark, sf001):
    raw, changes = read_table(spark, sf001, "raw_customers"), read_table(spark, sf001, "customer_batches")
    nations = read_table(spark, sf001, "raw_nations")
    history = batches.replay_batches(raw, changes)
    dim_hist = models.dim_customer_history(history, nations).where("is_current").drop(
        "valid_from", "valid_to", "is_current")
    dim = models.dim_customer(history, nations)
    assert Counter(tuple(r) for r in dim_hist.collect()) == Counter(tuple(r) for r in dim.collect())


def test_enriched_orders_fail_whole_on_a_long_value(spark, sf0001):
    wh = jobs.new_warehouse(spark, sf0001, "long-value")
    raw = [read_table(spark, sf0001, t) for t in ("raw_orders", "raw_customers", "raw_nations", "raw_regions")]
    # One made-up order comment longer than its declared 500 characters.
    long_orders = raw[0].withColumn(
        "o_comment", F.when(F.col("o_orderkey") == raw[0].agg(F.min("o_orderkey")).first()[0],
                            F.lit("x" * 501)).otherwise(F.col("o_comment")))
    with pytest.raises(jobs.LengthViolation):
        jobs.load_enriched_orders(wh, [long_orders, *raw[1:]])
    assert wh.read("fact_customer_orders_enriched").count() == 0
    loaded = jobs.load_enriched_orders(wh, raw)
    assert loaded.schema == models.enriched_orders_struct()


def test_total_orders_counts_only_the_range(spark):
    # Made-up customers and orders on the edges of 1992.
    cust = spark.createDataFrame(
        [(1, "a", None, 1, None, None, "X", None, True, None, None),
         (2, "b", None, 1, None, None, "X", None, True, None, None)],
        "c_custkey bigint, c_name string, c_address string, c_nationkey bigint, c_phone string, "
        "c_acctbal decimal(12,2), c_mktsegment string, c_comment string, current_flag boolean, "
        "start_date timestamp_ntz, end_date timestamp_ntz")
    days = [dt.date(1991, 12, 31), dt.date(1992, 1, 1), dt.date(1992, 12, 31), dt.date(1993, 1, 1)]
    orders = spark.createDataFrame(
        [(i + 1, 1, "O", 10, d, True, None, None) for i, d in enumerate(days)] + [(9, 2, "O", 5, days[0], True, None,
                                                                                   None)],
        "o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_totalprice int, o_orderdate date, "
        "current_flag boolean, start_date timestamp_ntz, end_date timestamp_ntz"
    ).withColumn("o_totalprice", F.col("o_totalprice").cast("decimal(12,2)"))
    out = models.fact_customer_total_orders(cust, orders).collect()
    assert [(r.c_custkey, r.customer_total_orders, float(r.customer_total_price)) for r in out] == [(1, 2, 20.0)]
