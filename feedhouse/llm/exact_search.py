"""Exact search for the largest inner products, as a join of pivot cells.

Queries belong to the cell of their nearest pivot. Bounds from small summaries tell which vectors could reach the top
results of each cell; only those travel to it, in blocks, and every block is solved where it lands.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedhouse.llm.buffers import written
from feedhouse.llm.vectors import best_rows, blocks_of, different_vectors, id_rows, matrix, ranked, usable_vectors

PIVOTS = 32


def nearest_pivots(vectors: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest pivot of each row, and its distance."""
    squares = (vectors**2).sum(axis=1)[:, None] + (pivots**2).sum(axis=1) - 2 * vectors @ pivots.T
    nearest = squares.argmin(axis=1)
    return nearest, np.linalg.norm(vectors - pivots[nearest], axis=1)


def search_exactly(vectors: DataFrame, queries: Column, k: int, pivots: int = PIVOTS) -> DataFrame:
    """For each row of ``vectors`` (``vec_id``, ``v``; whole numbers) chosen by ``queries``: its ``k`` best other rows.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, the inner product; ties go to smaller ids. A
    query with fewer than ``k`` other rows gets them all. An empty table gives an empty result.

    A query ``q`` in a cell with pivot ``p`` and radius ``r`` scores at most ``p.x + r |x|`` with a vector ``x``. Each
    pivot cell's summary holds its ``k + 1`` vectors nearest to the pivot, so the ``k``-th best score within the
    summaries is a score that the query surely reaches. Vectors that stay below the least of these in a cell stay
    away from it. Only pivots and summaries, whose sizes ``pivots`` and ``k`` bound, reach the driver.
    """
    spark = vectors.sparkSession
    vectors = written(vectors, "vectors")
    data = written(different_vectors(vectors, k + 1), "different-vectors")
    extent = data.agg(F.max(F.size("v")).alias("size"), F.max(F.aggregate("v", F.lit(0.0), lambda m, x: F.greatest(m, F.abs(x)))).alias("top")).first()
    dimensions, largest = extent["size"] or 0, extent["top"] or 0.0
    stored = np.min_scalar_type(-int(largest) - 1)
    exact = np.float64 if dimensions * largest**2 < 2**53 else np.int64
    points = matrix(data.orderBy(F.xxhash64("v"), "v").limit(pivots).toPandas()["v"], dimensions)
    if not len(points):
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")

    def cells(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            frame["cell"], frame["distance"] = nearest_pivots(matrix(frame["v"], dimensions), points)
            yield frame

    nearest = Window.partitionBy("cell").orderBy("distance", "v")
    summary = (data.mapInPandas(cells, "v array<double>, ids array<long>, cell int, distance double")
               .withColumn("n", F.row_number().over(nearest)).where(F.col("n") <= k + 1).toPandas())
    near, near_ids = matrix(summary["v"], dimensions), id_rows(summary["ids"])

    def query_blocks(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def with_cells() -> Iterator[pd.DataFrame]:
            for frame in frames:
                frame["cell"], frame["distance"] = nearest_pivots(matrix(frame["v"], dimensions), points)
                yield frame

        for cell, rows in blocks_of(with_cells(), "cell"):
            q, ids = matrix(rows["v"], dimensions), rows["vec_id"].to_numpy()
            sure = best_rows(ids, q @ near.T, near_ids, k).groupby("query_id")["score"].agg(["size", "min"])
            least = sure["min"].min() if len(sure) == len(rows) and (sure["size"] == k).all() else -np.inf
            yield pd.DataFrame({"cell": [cell], "radius": [rows["distance"].max()], "least": [float(least)],
                                "query_ids": [ids.tobytes()], "q": [q.astype(stored).tobytes()]})

    asked = written(vectors.where(queries).mapInPandas(query_blocks, "cell int, radius double, least double, query_ids binary, q binary"), "query-blocks")
    bounds = asked.groupBy("cell").agg(F.max("radius").alias("radius"), F.min("least").alias("least")).toPandas()

    def data_blocks(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def needed() -> Iterator[pd.DataFrame]:
            for frame in frames:
                x = matrix(frame["v"], dimensions)
                reach = x @ points[bounds["cell"]].T + np.linalg.norm(x, axis=1)[:, None] * bounds["radius"].to_numpy()
                row, group = np.nonzero(reach * (1 + np.sign(reach) * 1e-9) + 1e-6 >= bounds["least"].to_numpy())
                yield pd.DataFrame({"cell": bounds["cell"].to_numpy()[group], "ids": frame["ids"].to_numpy()[row], "v": frame["v"].to_numpy()[row]})

        for cell, rows in blocks_of(needed(), "cell"):
            ids = id_rows(rows["ids"])
            yield pd.DataFrame({"cell": [cell], "ids": [ids.tobytes()], "copies": [ids.shape[1]], "x": [matrix(rows["v"], dimensions).astype(stored).tobytes()]})

    def solve(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for block in frame.itertuples():
                q, x = (np.frombuffer(b, stored).astype(exact).reshape(-1, dimensions) for b in (block.q, block.x))
                ids = np.frombuffer(block.ids, np.int64).reshape(-1, block.copies)
                yield best_rows(np.frombuffer(block.query_ids, np.int64), q @ x.T, ids, k).astype({"score": "int64"})

    sent = data.mapInPandas(data_blocks, "cell int, ids binary, copies int, x binary")
    found = asked.select("cell", "query_ids", "q").join(sent, "cell").mapInPandas(solve, "query_id long, vec_id long, score long")
    return ranked(found, k)


def exact_neighbours(spark, root: str) -> DataFrame:
    """The 10 best inner products of every hundredth vector, on components scaled to whole numbers."""
    embeddings = spark.read.parquet(f"{root}/embeddings.parquet")
    vectors = usable_vectors(embeddings, lambda x: F.floor(x * 1024).cast("double"))
    return search_exactly(vectors, F.col("vec_id") % 100 == 0, 10)
