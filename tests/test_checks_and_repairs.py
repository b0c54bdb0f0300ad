"""Audit reports, report changes, history repair, quarantine and reconciliation: reference SQL and small hand-made tables."""

import datetime as dt

import pytest
from tests.helpers import assert_same, duck

from feedhouse import jobs
from feedhouse.operators.repair import REPAIRED_CUSTOMERS_SQL, repair_versions
from feedhouse.plans.audit import AUDIT_SUMMARY_SQL, FEED_OUTAGES_SQL, feed_outages
from feedhouse.plans.reconcile import reconcile_raw_with_files
from feedhouse.plans.region_report import region_report_changes_sql
from feedhouse.sinks.warehouse import Warehouse
from feedhouse.sources.feeds import Feed, MappedColumn

LANDED = "file_id bigint, stage_name string, path string, landed_at timestamp_ntz, length bigint, content binary"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", [
    (jobs.audit_summary, AUDIT_SUMMARY_SQL),
    (jobs.feed_outages, FEED_OUTAGES_SQL),
    (jobs.repair_customer_history, REPAIRED_CUSTOMERS_SQL),
    (jobs.region_report_changes, region_report_changes_sql(jobs.DEFAULT_AT, jobs.DEFAULT_LATER)),
])
def test_matches_reference_sql(spark, data_dir, folder, job, sql):
    root = f"{data_dir}/{folder}"
    assert_same(job(spark, root), duck(root), sql)


def test_outages_span_days_and_stay_open(spark):
    at = [dt.datetime(2025, 1, d, 12) for d in range(1, 8)]
    runs = spark.createDataFrame([
        (1, 7, at[0], "FAILED", "disk"), (2, 7, at[0], "FAILED", "net"), (3, 7, at[2], "FAILED", "disk"),
        (4, 7, at[3], None, None), (5, 7, at[4], "SUCCESS", None), (6, 7, at[5], "FAILED", None),
        (7, None, at[5], "FAILED", "no feed"),
    ], "log_id bigint, feed_id bigint, started_at timestamp_ntz, status string, error_message string")
    got = sorted(tuple(r) for r in feed_outages(runs).collect())
    assert got == [(7, 1, at[0], at[2], at[4], 3, "disk", 2), (7, 6, at[5], at[5], None, 1, None, 0)]


def test_repair_joins_gaps_and_is_stable(spark):
    day = [None, *(dt.datetime(2025, 1, d) for d in range(1, 6))]
    schema = "k bigint, v string, current_flag boolean, start_date timestamp_ntz, end_date timestamp_ntz"
    damaged = spark.createDataFrame([
        (1, "a", False, day[0], day[1]), (1, "a", False, day[2], day[3]), (1, "b", False, day[3], None),
        (1, "c", True, day[3], None), (1, "c", True, day[3], None), (1, None, False, day[5], day[5]), (None, "x", True, None, None),
    ], schema)
    repaired = repair_versions(damaged, "k", ["v"])
    want = {(1, "a", False, None, day[3]), (1, "c", False, day[3], day[5]), (1, None, True, day[5], None)}
    assert {tuple(r) for r in repaired.collect()} == want and repaired.count() == 3
    assert {tuple(r) for r in repair_versions(repaired, "k", ["v"]).collect()} == want


def _feed(number, columns, **changes):
    settings = dict(feed_id=number, name="test", source_path="in/", destination="RAW.REGION", stage="ST",
                    file_format="S3_CSV_COMMA_WITH_DOUBLE_QUOTES_SKIP_HEADER_1", load_mode="FULL", keys=("r_regionkey",),
                    active=True, columns=columns)
    return Feed(**{**settings, **changes})


REGION = (MappedColumn("r_regionkey", "NUMBER(38,0)"), MappedColumn("r_name", "VARCHAR(6)"))


def test_reconciliation_classes(spark, tmp_path):
    text = b"key,name\n1,ASIA\n2,AFRICA\n3,EUROPE\n4,NEW\n,NOKEY\n"
    landed = spark.createDataFrame([(1, "ST", "@ST/in/a.csv", dt.datetime(2025, 1, 1), len(text), text)], LANDED)
    wh = Warehouse(spark, str(tmp_path / "wh"))
    wh.publish("raw_regions", spark.createDataFrame([
        (1, "ASIA", "x", True), (1, "OLD", "x", False), (2, "africa", "x", True), (2, "africa", "y", True),
        (3, "EUROPE", "x", False), (5, "LEFT", "x", True), (6, "GONE", "x", False), (None, "NOKEY", "x", True),
    ], "r_regionkey bigint, r_name string, r_comment string, current_flag boolean"))
    rows = reconcile_raw_with_files(wh, landed, [_feed(1, REGION), _feed(2, REGION, keys=()), _feed(3, REGION, load_mode="APPEND")])
    assert [tuple(r) for r in rows.collect()] == [(1, "RAW.REGION", 4, 1, 1, 1, 1, 1, 1)]
