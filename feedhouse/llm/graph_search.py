"""Approximate search for the largest inner products with a hierarchical navigable small-world graph per shard."""

from __future__ import annotations

import io
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedhouse.llm.buffers import written
from feedhouse.llm.vectors import BLOCK_ROWS, best_rows, blocks_of, different_vectors, id_rows, matrix, ranked, usable_vectors

#: Vectors of a shard on average, links of a node, candidates for these links, and nodes that a search keeps in view.
SHARD_ROWS, LINKS, LINK_CANDIDATES, VIEW = 8192, 24, 48, 96
#: Nodes that a search expands at a time.
EXPANDED = 4


class Graph(NamedTuple):
    """A shard: vectors, their ids, and one flat array of links for each layer, from the top.

    ``nodes`` lists the vectors of all layers, and ``links`` their neighbours: ``LINKS`` places for each node, where a
    node without enough neighbours repeats itself. ``layers`` tells where each layer starts.
    """

    vectors: np.ndarray
    ids: np.ndarray
    layers: np.ndarray
    nodes: np.ndarray
    links: np.ndarray

    def to_bytes(self) -> bytes:
        file = io.BytesIO()
        np.savez(file, **self._asdict())
        return file.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> Graph:
        with np.load(io.BytesIO(data)) as stored:
            return cls(*(stored[name] for name in cls._fields))


def on_sphere(vectors: np.ndarray) -> np.ndarray:
    """Add a component that gives all vectors one length, so that a larger inner product means nearer."""
    squares = (vectors**2).sum(axis=1)
    return np.column_stack([vectors, np.sqrt(np.maximum(squares.max() - squares, 0))]).astype(np.float32)


def diverse_links(points: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """Up to ``LINKS`` neighbours of each node: near ones that are nearer to it than to the neighbours chosen before.

    Places left over go to the nearest of the rest.
    """
    own = points[nodes]
    count = min(LINK_CANDIDATES, len(nodes) - 1)
    links = np.repeat(nodes[:, None], LINKS, axis=1)
    if count < 1:
        return links
    for start in range(0, len(nodes), 512):
        part = np.arange(start, min(start + 512, len(nodes)))
        near = own[part] @ own.T
        near[np.arange(len(part)), part] = -np.inf
        at = np.argpartition(-near, count - 1, axis=1)[:, :count]
        close = np.take_along_axis(near, at, axis=1)
        order = np.argsort(-close, axis=1, kind="stable")
        at, close = np.take_along_axis(at, order, axis=1), np.take_along_axis(close, order, axis=1)
        between = np.matmul(own[at], own[at].transpose(0, 2, 1))
        chosen = np.zeros(at.shape, bool)
        for c in range(count):
            hidden = (chosen & (between[:, c] > close[:, c, None])).any(axis=1)
            chosen[:, c] = ~hidden
        first = np.argsort(~chosen, axis=1, kind="stable")[:, :LINKS]
        links[part, : first.shape[1]] = nodes[np.take_along_axis(at, first, axis=1)]
    return links


def build_graph(vectors: np.ndarray, ids: np.ndarray) -> Graph:
    """Each layer holds about one in ``LINKS`` nodes of the layer below; the lowest holds all."""
    points, rng = on_sphere(vectors), np.random.default_rng(3)
    heights = np.floor(rng.exponential(1 / np.log(LINKS), len(vectors))).astype(int)
    layers = [np.flatnonzero(heights >= h) for h in range(heights.max(), -1, -1)]
    return Graph(vectors, ids, np.cumsum([0, *map(len, layers)]), np.concatenate(layers), np.concatenate([diverse_links(points, nodes) for nodes in layers]))


def search_graph(graph: Graph, queries: np.ndarray) -> np.ndarray:
    """The nodes in view of each query (row) at the end of its walk through all layers; -1 fills up free places."""
    points, asked = graph.vectors.astype(np.float32), queries.astype(np.float32)
    everyone = np.arange(len(asked))[:, None]
    view = np.full((len(asked), VIEW), -1)
    top = graph.nodes[: graph.layers[1]]
    scores = asked @ points[top].T
    best = np.argsort(-scores, axis=1)[:, :VIEW]
    view[:, : best.shape[1]] = top[best]
    near = np.full(view.shape, -np.inf, np.float32)
    near[:, : best.shape[1]] = np.take_along_axis(scores, best, axis=1)
    for low, high in zip(graph.layers[1:-1], graph.layers[2:], strict=True):
        place = np.zeros(len(points), np.int64)
        place[graph.nodes[low:high]] = np.arange(low, high)
        seen = np.zeros((len(asked), len(points) + 1), bool)
        seen[everyone, view] = True
        done = view < 0
        while True:
            waiting = np.where(done, -np.inf, near)
            at = np.argsort(-waiting, axis=1)[:, :EXPANDED]
            active = np.flatnonzero(waiting.max(axis=1) > -np.inf)
            if not len(active):
                break
            at = at[active]
            rows = active[:, None]
            usable = ~done[rows, at]
            done[rows, at] = True
            found = np.where(usable[:, :, None], graph.links[place[np.maximum(view[rows, at], 0)]], -1).reshape(len(active), -1)
            found.sort(axis=1)
            fresh = ~seen[rows, found] & (found >= 0)
            fresh[:, 1:] &= found[:, 1:] != found[:, :-1]
            seen[rows, found] = True
            score = np.matmul(points[found], asked[active][:, :, None])[:, :, 0]
            score[~fresh] = -np.inf
            all_near = np.concatenate([near[active], score], axis=1)
            kept = np.argpartition(-all_near, VIEW - 1, axis=1)[:, :VIEW]
            near[active] = np.take_along_axis(all_near, kept, axis=1)
            view[active] = np.take_along_axis(np.concatenate([view[active], np.where(fresh, found, -1)], axis=1), kept, axis=1)
            done[active] = np.take_along_axis(np.concatenate([done[active], ~fresh], axis=1), kept, axis=1)
    return view


def search_approximately(vectors: DataFrame, queries: Column, k: int, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """For each row of ``vectors`` (``vec_id``, ``v``) chosen by ``queries``: about its ``k`` best other rows.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, the inner product in double precision; ties go
    to smaller ids. Equal vectors share a node. Every vector is indexed: shards hold about ``shard_rows`` different
    vectors by hash, each query walks every shard's graph, and the shards' results are merged. An empty table gives
    an empty result.
    """
    vectors = written(vectors, "vectors")
    data = written(different_vectors(vectors, k + 1), "different-vectors")
    size = data.agg(F.count("*").alias("rows"), F.max(F.size("v")).alias("dimensions")).first()
    shards, dimensions = -(-size["rows"] // shard_rows) or 1, size["dimensions"] or 0

    def graphs(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting: list[pd.DataFrame] = []
        for frame in frames:
            for shard, rows in frame.groupby("shard", sort=False):
                if waiting and waiting[0]["shard"].iat[0] != shard:
                    yield build(pd.concat(waiting, ignore_index=True))
                    waiting = []
                waiting.append(rows)
        if waiting:
            yield build(pd.concat(waiting, ignore_index=True))

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        graph = build_graph(matrix(rows["v"], dimensions), id_rows(rows["ids"]))
        return pd.DataFrame({"shard": [rows["shard"].iat[0]], "graph": [graph.to_bytes()]})

    def query_blocks(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for _, rows in blocks_of((frame.assign(block=0) for frame in frames), "block"):
            for start in range(0, len(rows), BLOCK_ROWS):
                part = rows[start : start + BLOCK_ROWS]
                yield pd.DataFrame({"query_ids": [part["vec_id"].to_numpy().tobytes()], "q": [matrix(part["v"], dimensions).tobytes()]})

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples():
                graph, ids = Graph.from_bytes(row.graph), np.frombuffer(row.query_ids, np.int64)
                q = np.frombuffer(row.q).reshape(-1, dimensions)
                for start in range(0, len(ids), 512):
                    part = slice(start, start + 512)
                    view = search_graph(graph, q[part])
                    scores = np.matmul(graph.vectors[view], q[part][:, :, None])[:, :, 0]
                    scores[view < 0] = -np.inf
                    yield best_rows(ids[part], scores, graph.ids[view], k)

    index = (data.withColumn("shard", F.pmod(F.xxhash64("v"), F.lit(shards)).cast("int"))
             .repartition("shard").sortWithinPartitions("shard").mapInPandas(graphs, "shard int, graph binary"))
    asked = (vectors.where(queries).mapInPandas(query_blocks, "query_ids binary, q binary")
             .withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))))
    return ranked(asked.join(index, "shard").mapInPandas(search, "query_id long, vec_id long, score double"), k)


def approximate_neighbours(spark, root: str) -> DataFrame:
    """About the 20 best inner products of every twentieth vector; a vector of zeros takes no part."""
    vectors = usable_vectors(spark.read.parquet(f"{root}/embeddings.parquet"))
    return search_approximately(vectors.where(F.exists("v", lambda x: x != 0)), F.col("vec_id") % 20 == 0, 20)
