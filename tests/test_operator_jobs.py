"""Single-operator jobs against their reference SQL over the same tables."""

import pytest

from feedhouse import operator_jobs as oj
from tests.helpers import assert_same, duck

PAIRS = [
    (oj.scan_table, oj.SCAN_TABLE_SQL),
    (oj.list_stage_files, oj.LIST_STAGE_FILES_SQL),
    (oj.add_tracking_columns, oj.ADD_TRACKING_COLUMNS_SQL),
    (oj.project_alias, oj.PROJECT_ALIAS_SQL),
    (oj.filter_compare, oj.FILTER_COMPARE_SQL),
    (oj.filter_date_range, oj.FILTER_DATE_RANGE_SQL),
    (oj.join_inner, oj.JOIN_INNER_SQL),
    (oj.join_chain, oj.JOIN_CHAIN_SQL),
    (oj.join_left, oj.JOIN_LEFT_SQL),
    (oj.agg_count_sum, oj.AGG_COUNT_SUM_SQL),
    (oj.agg_count_distinct, oj.AGG_COUNT_DISTINCT_SQL),
    (oj.sort_limit, oj.SORT_LIMIT_SQL),
    (oj.scalar_cast_concat, oj.SCALAR_CAST_CONCAT_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", PAIRS, ids=[p[0].__name__ for p in PAIRS])
def test_job_matches_sql(spark, data_dir, folder, job, sql):
    root = f"{data_dir}/{folder}"
    assert_same(job(spark, root), duck(root), sql)


def test_merge_match_classes_every_key(spark, sf001):
    sides = {r.side for r in oj.join_merge_match(spark, sf001).collect()}
    assert sides <= {"matched", "source_only", "target_only"} and "matched" in sides


def test_dedup_by_key_keeps_one_row_per_key(spark, sf001):
    df = oj.dedup_by_key(spark, sf001)
    keyed = df.where("c_custkey IS NOT NULL")
    assert keyed.count() == keyed.select("c_custkey").distinct().count()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_surrogate_keys_match_sql(spark, data_dir, folder):
    from feedhouse import jobs
    from feedhouse.operators.keys import surrogate_keys_sql

    root = f"{data_dir}/{folder}"
    cols = ["batch_id", "extracted_at", "c_custkey", "c_name", "c_address", "c_nationkey", "c_phone", "c_acctbal",
            "c_mktsegment", "c_comment"]
    assert_same(jobs.assign_surrogate_keys(spark, root), duck(root), surrogate_keys_sql("customer_batches", cols))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_update_where_matches_sql(spark, data_dir, folder):
    from feedhouse import jobs
    from feedhouse.operators.update import deactivate_feeds_sql

    root = f"{data_dir}/{folder}"
    assert_same(jobs.update_where(spark, root), duck(root), deactivate_feeds_sql())


def test_positional_scan_keeps_records_that_do_not_fit(spark, sf001, monkeypatch):
    from feedhouse import jobs

    feed, landed = jobs._feed(spark, sf001, 16)
    # Made-up files: a record whose first field is no number, one with a single field, and bytes that are not gzip.
    path = f"{feed.prefix}/made_up.csv"
    text = "\n".join(["header"] * feed.dialect.skip_header + [feed.dialect.delimiter.join(["x"] * 9), "7"])
    files = spark.createDataFrame([(1, feed.stage, path, None, 9, text.encode()), (2, feed.stage, path + ".gz", None, 1, b"?")],
                                  landed.select("file_id", "stage_name", "path", "landed_at", "length", "content").schema)
    monkeypatch.setattr(jobs, "_feed", lambda *_: (feed, files))
    rows = {(r["file_id"], r["record_no"]): r for r in oj.scan_positional(spark, sf001).collect()}
    assert {k: r["reason"] for k, r in rows.items()} == {(1, 1): "type", (1, 2): None, (2, None): "file"}
    assert rows[1, 1]["record"].startswith("x")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_mapped_types_match_the_feeds_and_stay_in_spark(spark, data_dir, folder, monkeypatch):
    from feedhouse import jobs
    from feedhouse.sources.feeds import load_feeds

    root = f"{data_dir}/{folder}"
    headers, columns, _ = jobs._control(spark, root)
    want = sorted((f.feed_id, i, c.name, c.field_type.spark_type.simpleString())
                  for f in load_feeds(headers, columns) for i, c in enumerate(f.columns, 1))
    with monkeypatch.context() as patched:
        patched.setattr(type(headers), "collect", lambda _: pytest.fail("rows were collected"))
        mapped = oj.table_from_mapping(spark, root)
    assert sorted(tuple(r) for r in mapped.collect()) == want
