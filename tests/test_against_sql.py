"""Jobs whose result reference SQL can state, and loads whose result fits on a page."""

import dataclasses
import datetime as dt

import pytest

from feedhouse import jobs
from feedhouse.plans import batches, ingest, models, quality, region_report
from feedhouse.sinks.warehouse import Warehouse
from tests.helpers import assert_same, duck
from tests.test_lasting_warehouse import NOON, _feeds, _landed

OLD = dt.datetime(2024, 1, 1)
REGION = "r_regionkey bigint, r_name string, r_comment string, current_flag boolean, start_date timestamp_ntz, end_date timestamp_ntz"


@pytest.mark.parametrize("job, sql", [
    (jobs.dim_location, models.DIM_LOCATION_SQL),
    (jobs.fact_lineitem, models.FACT_LINEITEM_SQL),
    (jobs.region_report_as_of, region_report.region_report_as_of_sql(jobs.DEFAULT_AT)),
    (jobs.customer_snapshot_as_of, batches.customer_snapshot_as_of_sql(jobs.DEFAULT_AT)),
    (jobs.orders_with_customer_as_loaded, batches.ORDERS_WITH_CUSTOMER_AS_LOADED_SQL),
    (jobs.top_suppliers_by_revenue, quality.TOP_SUPPLIERS_BY_REVENUE_SQL),
    (jobs.raw_key_profile, quality.RAW_KEY_PROFILE_SQL),
])
def test_job_equals_its_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), duck(sf001), sql)


@pytest.mark.parametrize("mode, expected", [
    # Key 1 is equal, 2 differs, 3 is closed and differs, 4 is new, and the last row has no key.
    ("FULL", [(1, "same", True, OLD, None), (2, "new", False, OLD, NOON), (3, "new", False, OLD, NOON), (4, "new", True, NOON, None), (None, "new", True, NOON, None)]),
    ("INCREMENTAL", [(1, "same", True, OLD, None), (2, "new", False, OLD, NOON), (3, "old", False, OLD, OLD), (4, "new", True, NOON, None), (None, "new", True, NOON, None)]),
    ("BULK", [(1, "same", False, OLD, NOON), (2, "old", False, OLD, NOON), (3, "old", False, OLD, OLD), (4, "new", True, NOON, None), (None, "new", True, NOON, None)]),
])
def test_each_mode_on_made_up_rows(spark, sf0001, tmp_path, mode, expected):
    [regions], _ = _feeds(spark, sf0001, 8)
    feed = dataclasses.replace(regions, load_mode=mode)
    wh = Warehouse(spark, str(tmp_path / "wh"))
    held = [(1, "same", "c", True, OLD, None), (2, "old", "c", True, OLD, None), (3, "old", "c", False, OLD, OLD)]
    wh.publish(feed.table, spark.createDataFrame(held, REGION))
    files = _landed(spark, ("@RAW_STAGE/regions/a", "h\n1,same,c\n2,older,c\n3,new,c\n4,new,c\n,new,c\n"), ("@RAW_STAGE/regions/b", "h\n2,new,c\n"))
    outcome = ingest.run_feed(spark, wh, files, feed, NOON)
    rows = wh.read(feed.table).select("r_regionkey", "r_name", "current_flag", "start_date", "end_date").collect()
    assert sorted(map(tuple, rows), key=str) == sorted(expected, key=str)
    assert (outcome.status, outcome.source_count, outcome.destination_count) == ("SUCCESS", 6, 5)

    # A run without any accepted record fails in the modes that need one, and leaves the table alone.
    nothing = ingest.run_feed(spark, wh, _landed(spark, ("@RAW_STAGE/regions/c", "h\nbad,x,c\n")), feed, NOON + dt.timedelta(days=1))
    assert (nothing.status, nothing.source_count) == ("SUCCESS" if mode == "FULL" else "FAILED", 0)
    assert sorted(map(tuple, wh.read(feed.table).select("r_regionkey", "r_name", "current_flag", "start_date", "end_date").collect()), key=str) == sorted(expected, key=str)
