"""Vector tables: which rows take part in a search, and how vectors travel in blocks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows of a block of queries or data.
BLOCK_ROWS = 2048


def usable_vectors(embeddings: DataFrame, component: Callable[[Column], Column] = lambda x: x) -> DataFrame:
    """Rows with an id and only finite components, as ``vec_id`` and ``v`` (``component`` of each value as a double).

    A vector that is null or holds null, NaN or infinite components takes no part. Of several vectors with one id, the
    smallest in array order does. Other columns are not read.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (
        embeddings.where(F.col("vec_id").isNotNull() & F.coalesce(finite, F.lit(False)))
        .select(F.col("vec_id").cast("long"), F.transform("embedding", lambda x: component(x.cast("double"))).alias("v"))
        .groupBy("vec_id").agg(F.min("v").alias("v"))
    )


def different_vectors(vectors: DataFrame, copies: int) -> DataFrame:
    """One row per different vector: ``v`` and the ``copies`` smallest ids that have it, as ``ids``.

    With equal scores going to smaller ids, further copies cannot enter a result of fewer than ``copies`` rows. Spark
    applies the limit before its shuffle, so a vector that fills a third of the table stays small.
    """
    order = Window.partitionBy("v").orderBy("vec_id")
    kept = vectors.withColumn("n", F.row_number().over(order)).where(F.col("n") <= copies)
    return kept.groupBy("v").agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))


def matrix(column: pd.Series, dimensions: int) -> np.ndarray:
    """Vectors as rows; a shorter one is filled up with zeros, which change no inner product."""
    result = np.zeros((len(column), dimensions))
    for i, v in enumerate(column):
        result[i, : len(v)] = v
    return result


def best_rows(query_ids: np.ndarray, scores: np.ndarray, ids: np.ndarray, k: int) -> pd.DataFrame:
    """Each query's ``k`` best candidates of a block: ties to smaller ids, without the query itself.

    ``scores`` has a row for each query. ``ids`` has a row of ids for each column of ``scores``, or for each score
    where it has three dimensions, filled up with -1.
    """
    top = np.argpartition(-scores, min(k, scores.shape[1] - 1), axis=1)[:, : k + 1]
    lowest = np.take_along_axis(scores, top, axis=1).min(axis=1)
    query, column = np.nonzero(scores >= lowest[:, None])
    found = ids[column] if ids.ndim == 2 else ids[query, column]
    rows = pd.DataFrame({"query_id": np.repeat(query_ids[query], found.shape[1]), "vec_id": found.ravel(),
                         "score": np.repeat(scores[query, column], found.shape[1])})
    rows = rows[(rows["vec_id"] != rows["query_id"]) & (rows["vec_id"] != NO_ID) & np.isfinite(rows["score"])]
    rows = rows.sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True])
    return rows.groupby("query_id", sort=False).head(k)


#: Fills up rows of ids; no usable id equals it.
NO_ID = np.iinfo(np.int64).min


def id_rows(ids: pd.Series) -> np.ndarray:
    """Lists of ids as rows of one width, filled up with ``NO_ID``."""
    result = np.full((len(ids), max(map(len, ids), default=1)), NO_ID)
    for i, row in enumerate(ids):
        result[i, : len(row)] = row
    return result


def ranked(found: DataFrame, k: int) -> DataFrame:
    """Merge the blocks' results: each query's ``k`` best rows with their ``rank`` from 1."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def blocks_of(frames: Iterator[pd.DataFrame], key: str) -> Iterator[tuple[int, pd.DataFrame]]:
    """Gather a task's rows into blocks of one key; a block closes at ``BLOCK_ROWS`` rows or at the end."""
    waiting: dict[int, list[pd.DataFrame]] = {}
    for frame in frames:
        for value, rows in frame.groupby(key, sort=False):
            held = waiting.setdefault(value, [])
            held.append(rows)
            if sum(map(len, held)) >= BLOCK_ROWS:
                yield value, pd.concat(waiting.pop(value), ignore_index=True)
    for value, held in waiting.items():
        yield value, pd.concat(held, ignore_index=True)
