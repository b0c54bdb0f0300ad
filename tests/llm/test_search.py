"""Vector searches against brute force, over vectors made up for the tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedhouse.llm.exact_search import search_exactly
from feedhouse.llm.graph_search import search_approximately
from feedhouse.llm.vectors import usable_vectors

SCHEMA = "vec_id long, embedding array<float>, v string, ids string"


@pytest.fixture(scope="module")
def table(spark):
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(6, 12))
    points = (centres[rng.integers(0, 6, 900)] + rng.normal(size=(900, 12)) * 0.3).astype(np.float32)
    points[300:600] = points[300]  # a third of all rows is one vector
    rows = [(i, [float(x) for x in p], "clash", "clash") for i, p in enumerate(points)]
    odd = [(None, rows[0][1]), (1001, None), (1002, [None, 1.0]), (1003, [float("nan")] * 12), (1004, [float("inf")] * 12), (1005, []), (1006, [1.0])]
    return spark.createDataFrame(rows + rows[:3] + [(*r, "clash", "clash") for r in odd], SCHEMA)


def brute_force(vectors, chosen, k):
    ids = np.array([r["vec_id"] for r in vectors])
    x = np.zeros((len(ids), 12))
    for i, r in enumerate(vectors):
        x[i, : len(r["v"])] = r["v"]
    for q in np.flatnonzero(chosen(ids)):
        scores = x @ x[q]
        order = [i for i in np.lexsort((ids, -scores)) if i != q][:k]
        yield int(ids[q]), [int(ids[i]) for i in order]


def found_by(result):
    found = {}
    for r in result.orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append(r["vec_id"])
    return found


def test_exact_search(table):
    vectors = usable_vectors(table, lambda x: F.floor(x * 64).cast("double"))
    want = dict(brute_force(vectors.collect(), lambda ids: ids % 7 == 0, 5))
    assert found_by(search_exactly(vectors, F.col("vec_id") % 7 == 0, 5, pivots=8)) == want
    few = vectors.where("vec_id < 3")
    assert {k: len(v) for k, v in found_by(search_exactly(few, F.lit(True), 5)).items()} == {0: 2, 1: 2, 2: 2}
    assert search_exactly(vectors.limit(0), F.lit(True), 5).count() == 0


def test_graph_search_finds_nearly_all(table):
    vectors = usable_vectors(table)
    want = dict(brute_force(vectors.collect(), lambda ids: ids % 7 == 0, 10))
    found = found_by(search_approximately(vectors, F.col("vec_id") % 7 == 0, 10, shard_rows=200))
    assert set(found) == set(want) and all(len(v) == 10 for v in found.values())
    assert sum(len(set(found[q]) & set(want[q])) for q in want) >= 0.95 * 10 * len(want)
    assert search_approximately(vectors.limit(0), F.lit(True), 5).count() == 0
