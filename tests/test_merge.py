"""Every cell of the merge matrix, for each load mode, on a small made-up table."""

import datetime as dt
from collections import Counter

import pytest

from feedhouse.functions.tracking import ts_literal
from feedhouse.operators.merge import MergeConflict, merge_scd2, merge_tracked, upsert

T0, T1, N = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1), dt.datetime(2024, 3, 1)
TARGET = [
    (1, "a", True, T0, None),
    (2, "b", True, T0, None),
    (3, "c", False, T0, T1),
    (4, "d", False, T0, T1),
    (5, "e", True, T0, None),
    (6, None, True, T0, None),
    (None, "n", True, T0, None),
]
SOURCE = [(1, "a"), (2, "B"), (3, "C"), (4, "d"), (6, "f"), (7, "g"), (None, "n")]
SCHEMA = "id bigint, v string, current_flag boolean, start_date timestamp_ntz, end_date timestamp_ntz"

EXPECTED = {
    "FULL": [(1, "a", True, T0, None), (2, "B", False, T0, N), (3, "C", False, T0, N), (4, "d", False, T0, T1),
             (5, "e", True, T0, None), (6, "f", False, T0, N), (7, "g", True, N, None), (None, "n", True, T0, None),
             (None, "n", True, N, None)],
    "INCREMENTAL": [(1, "a", True, T0, None), (2, "B", False, T0, N), (3, "c", False, T0, T1),
                    (4, "d", False, T0, T1), (5, "e", True, T0, None), (6, "f", False, T0, N), (7, "g", True, N, None),
                    (None, "n", True, T0, None), (None, "n", True, N, None)],
    "BULK": [(1, "a", False, T0, N), (2, "b", False, T0, N), (3, "c", False, T0, T1), (4, "d", False, T0, T1),
             (5, "e", True, T0, None), (6, None, False, T0, N), (7, "g", True, N, None), (None, "n", True, T0, None),
             (None, "n", True, N, None)],
    "TYPE2": [(1, "a", True, T0, None), (2, "b", False, T0, N), (2, "B", True, N, None), (3, "c", False, T0, T1),
              (3, "C", True, N, None), (4, "d", False, T0, T1), (4, "d", True, N, None), (5, "e", True, T0, None),
              (6, None, False, T0, N), (6, "f", True, N, None), (7, "g", True, N, None), (None, "n", True, T0, None),
              (None, "n", True, N, None)],
}


@pytest.fixture(scope="module")
def frames(spark):
    return spark.createDataFrame(TARGET, SCHEMA), spark.createDataFrame(SOURCE, "id bigint, v string")


@pytest.mark.parametrize("mode", sorted(EXPECTED))
@pytest.mark.parametrize("broadcast_bytes", ["10m", "-1"])
def test_matrix(spark, frames, mode, broadcast_bytes):
    target, source = frames
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast_bytes)
    try:
        out = merge_tracked(target, source, ["id"], mode, ts_literal(N)).collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert Counter(tuple(r) for r in out) == Counter(EXPECTED[mode])


def test_columns_the_source_lacks_are_left_alone(spark):
    target = spark.createDataFrame([(1, "a", "x", True, None, None)], "id bigint, v string, w string, current_flag boolean, "
                                   "start_date timestamp_ntz, end_date timestamp_ntz")
    source = spark.createDataFrame([(1, "a"), (2, "b")], "id bigint, v string")
    for mode in ("FULL", "INCREMENTAL", "TYPE2"):
        rows = {tuple(r)[:4] for r in merge_tracked(target, source, ["id"], mode, ts_literal(N)).collect()}
        assert rows == {(1, "a", "x", True), (2, "b", None, True)}, mode


def test_strict_upsert_refuses_repeated_source_rows(spark):
    target = spark.createDataFrame([(1, "a")], "id bigint, v string")
    source = spark.createDataFrame([(1, "b"), (1, "b")], "id bigint, v string")
    assert [tuple(r) for r in upsert(target, source, ["id"]).collect() if r.v == "b"][0] == (1, "b")
    with pytest.raises(MergeConflict):
        upsert(target, source, ["id"], collapse_repeats=False)


def test_append_adds_every_row(frames):
    target, source = frames
    out = merge_tracked(target, source, ["id"], "APPEND", ts_literal(N))
    assert out.count() == 14


def test_type2_second_run_changes_nothing(frames):
    target, source = frames
    once = merge_scd2(target, source, ["id"], ts_literal(N))
    twice = merge_scd2(once, source.where("id IS NOT NULL"), ["id"], ts_literal(N + dt.timedelta(days=1)))
    assert Counter(tuple(r) for r in twice.collect()) == Counter(tuple(r) for r in once.collect())


def test_upsert_overwrites_with_nulls_and_inserts(spark):
    target = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b"), (3, "c")], "id bigint, v string")
    source = spark.createDataFrame([(1, None), (4, "d"), (None, "z")], "id bigint, v string")
    out = Counter(tuple(r) for r in upsert(target, source, ["id"]).collect())
    assert out == Counter([(1, None), (1, None), (2, "b"), (3, "c"), (4, "d"), (None, "z")])


def test_upsert_rejects_two_sources_for_one_target(spark):
    target = spark.createDataFrame([(1, "a")], "id bigint, v string")
    source = spark.createDataFrame([(1, "x"), (1, "y")], "id bigint, v string")
    with pytest.raises(MergeConflict):
        upsert(target, source, ["id"])


def test_key_only_table_inserts_new_keys(spark):
    target = spark.createDataFrame([(1, True, T0, None)], "id bigint, current_flag boolean, start_date timestamp_ntz, "
                                                          "end_date timestamp_ntz")
    source = spark.createDataFrame([(1,), (2,)], "id bigint")
    out = merge_tracked(target, source, ["id"], "FULL", ts_literal(N))
    assert sorted(tuple(r) for r in out.collect()) == [(1, True, T0, None), (2, True, N, None)]
