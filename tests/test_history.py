"""The one-pass Type 2 replay against a plain sequential replay, batch by batch."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from feedhouse.functions.tracking import ts_literal
from feedhouse.operators.dedup import one_row_per_key
from feedhouse.operators.history import table_after, versions_by_unit
from feedhouse.operators.merge import merge_scd2
from feedhouse.plans import batches
from feedhouse.plans.batches import CUSTOMER_KEYS, batch_order
from feedhouse.plans.models import CUSTOMER_COLUMNS
from feedhouse.sources.tables import read_table
from tests.helpers import rows_of_spark

VALUES = ("c_name", "c_address", "c_nationkey", "c_phone", "c_acctbal", "c_mktsegment", "c_comment")


def _sort_key(r):
    return (-r["extracted_at"].timestamp(), tuple((r[v] is not None, r[v]) for v in VALUES))


def _differs(a, b):
    return any(a[v] != b[v] for v in VALUES)


def sequential_replay(initial, changes):
    rows = [dict(r) for r in initial]
    by_batch = defaultdict(list)
    for r in changes:
        by_batch[r["batch_id"]].append(r)
    summary = {}
    prior_max = None
    for b in sorted(by_batch):
        batch = by_batch[b]
        as_of = max(r["extracted_at"] for r in batch)
        late = sum(1 for r in batch if prior_max is not None and r["extracted_at"] < prior_max)
        prior_max = as_of if prior_max is None else max(prior_max, as_of)
        survivors = {}
        nulls = []
        for r in sorted(batch, key=_sort_key):
            if r["c_custkey"] is None:
                nulls.append(r)
            elif r["c_custkey"] not in survivors:
                survivors[r["c_custkey"]] = r
        stats = Counter(source_rows=len(batch), kept_rows=len(survivors) + len(nulls), null_keys=len(nulls),
                        late_rows=late)
        for key, s in survivors.items():
            cur = [r for r in rows if r["c_custkey"] == key and r["current_flag"]]
            changed = [r for r in cur if _differs(r, s)]
            if not cur:
                stats["new_keys"] += 1
            elif changed:
                stats["changed"] += 1
            else:
                stats["unchanged"] += 1
            for r in changed:
                r["current_flag"], r["end_date"] = False, as_of
            if not cur or changed:
                rows.append({"c_custkey": key, **{v: s[v] for v in VALUES}, "current_flag": True,
                             "start_date": as_of, "end_date": None})
        for s in nulls:
            rows.append({"c_custkey": None, **{v: s[v] for v in VALUES}, "current_flag": True,
                         "start_date": as_of, "end_date": None})
        summary[b] = stats
    return rows, summary


COLS = ("c_custkey", *VALUES, "current_flag", "start_date", "end_date")


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_replay_matches_sequential(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    initial = read_table(spark, root, "raw_customers")
    changes = read_table(spark, root, "customer_batches")
    want_rows, want_summary = sequential_replay(
        [r.asDict() for r in initial.collect()], [r.asDict() for r in changes.collect()]
    )
    got = batches.replay_batches(initial, changes)
    assert Counter(tuple(r[c] for c in COLS) for r in got.collect()) == Counter(
        tuple(r[c] for c in COLS) for r in want_rows
    )
    summary = {r["batch_id"]: r.asDict() for r in batches.batch_change_summary(initial, changes).collect()}
    assert set(summary) == set(want_summary)
    for b, stats in want_summary.items():
        for field in ("source_rows", "kept_rows", "null_keys", "new_keys", "changed", "unchanged", "late_rows"):
            assert summary[b][field] == stats[field], (b, field)


def test_replay_laws(spark, sf001):
    initial = read_table(spark, sf001, "raw_customers")
    changes = read_table(spark, sf001, "customer_batches")
    history = batches.replay_batches(initial, changes)
    # Reapplying the last batch adds nothing.
    last = batches.latest_batch(changes)
    again = batches.merge_batch(history, changes, "TYPE2", last)
    assert again.count() == history.count()
    # With unique current keys before, each non-NULL key has at most one current row after.
    multi = history.where("current_flag AND c_custkey IS NOT NULL").groupBy("c_custkey").count().where("count > 1")
    before = initial.where("current_flag AND c_custkey IS NOT NULL").groupBy("c_custkey").count().where("count > 1")
    assert multi.join(before, "c_custkey", "left_anti").count() == 0


def test_table_after_each_unit_is_chosen_from_the_versions_of_one_pass(spark, sf0001, tmp_path):
    initial = read_table(spark, sf0001, "raw_customers")
    # A current row may hold an end date; it keeps it until it is closed.
    initial = initial.withColumn("end_date", F.coalesce("end_date", F.when(F.col("c_custkey") % 2 == 0, ts_literal("2031-01-01"))))
    changes = read_table(spark, sf0001, "customer_batches").where("batch_id <= 3")
    found = versions_by_unit(initial, changes, CUSTOMER_KEYS, "batch_id", "extracted_at", batch_order())
    found.write.parquet(f"{tmp_path}/versions")
    versions, table = spark.read.parquet(f"{tmp_path}/versions"), initial
    for unit in (1, 2, 3):
        rows = changes.where(F.col("batch_id") == unit)
        source = one_row_per_key(rows, CUSTOMER_KEYS, batch_order()).select(*CUSTOMER_COLUMNS)
        table = merge_scd2(table, source, CUSTOMER_KEYS, ts_literal(rows.agg(F.max("extracted_at")).first()[0])).localCheckpoint()
        after = table_after(versions, unit)
        assert rows_of_spark(after) == rows_of_spark(table)
        # Nothing is joined or shuffled again for a unit.
        assert "Exchange" not in after._jdf.queryExecution().executedPlan().toString()
