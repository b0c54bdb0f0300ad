"""The tree of all prefixes of conversations: which beginnings they share, and what sharing them would save.

Identical conversations are first collapsed into weighted sequences, so all further work grows with the different ones.
Sequences that are no proper prefix of another are leaves. Each node's figures are sums over the sequences through it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedhouse.llm.buffers import written

#: A node's name is a digest of all turns up to it, in order; the root has none.
NODE_BYTES = 20
ROOT = b""
#: Conversations in one row of an end list.
BLOCK_IDS = 10_000


def named_prefixes(turns: DataFrame) -> DataFrame:
    """Name every prefix of every conversation: one row per turn.

    Columns: ``conv_id``, ``depth`` (from 1), ``node``, ``parent``, ``chars`` of the turn's text, ``before`` (characters
    of all earlier texts) and ``last``. Turns are sorted by ``turn`` (null first), then role, then a digest of the text.
    They are digested before they move and stream through in order, so a task holds one batch of digests at a time.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digests = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), "turn", role.alias("role"), F.unhex(F.sha2(text, 256)).alias("digest"), F.char_length(text).cast("long").alias("chars"))
    kinds = {"conv_id": pa.int64(), "depth": pa.int64(), "node": pa.binary(), "parent": pa.binary(), "chars": pa.int64(), "before": pa.int64(), "last": pa.bool_()}

    def to_batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds.values())], names=list(kinds))

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None  # the latest turn, until it is known whether another follows
        for batch in batches:
            rows = []
            for conv_id, role, digest, chars in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "digest", "chars")), strict=True):
                depth, parent, before = 1, ROOT, 0
                if held:
                    follows = held[0] == conv_id
                    rows.append((*held, not follows))
                    if follows:
                        depth, parent, before = held[1] + 1, held[2], held[5] + held[4]
                node = hashlib.blake2b(parent + digest + role.encode("utf-8", "surrogatepass"), digest_size=NODE_BYTES).digest()
                held = (conv_id, depth, node, parent, chars, before)
            yield to_batch(rows)
        if held:
            yield to_batch([(*held, True)])

    ordered = digests.repartition("conv_id").sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "role", "digest")
    return ordered.mapInArrow(name, "conv_id long, depth long, node binary, parent binary, chars long, before long, last boolean")


def end_lists(ends: DataFrame) -> DataFrame:
    """The conversations (``conv_id``) that end at each ``node``, in ascending order, as text.

    One row holds up to ``BLOCK_IDS`` of them, joined by commas, and ``first_id``. Sorting is dealt out by node and id,
    so a node where very many conversations end is sorted by many tasks.
    """
    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, ids = None, []
        for batch in batches:
            rows = []
            for now, conv_id in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                if now != node or len(ids) == BLOCK_IDS:
                    if ids:
                        rows.append((node, ids))
                    node, ids = now, []
                ids.append(conv_id)
            yield to_batch(rows)
        if ids:
            yield to_batch([(node, ids)])

    def to_batch(rows: list[tuple[bytes, list[int]]]) -> pa.RecordBatch:
        columns = [pa.array([node for node, _ in rows], pa.binary()), pa.array([ids[0] for _, ids in rows], pa.int64()),
                   pa.array([",".join(map(str, ids)) for _, ids in rows], pa.string())]
        return pa.RecordBatch.from_arrays(columns, names=["node", "first_id", "ids"])

    dealt = ends.select("node", "conv_id").repartitionByRange("node", "conv_id").sortWithinPartitions("node", "conv_id")
    return dealt.mapInArrow(blocks, "node binary, first_id long, ids string")


def end_digests(lists: DataFrame) -> DataFrame:
    """SHA-256 of each node's whole end list: ``node`` and ``ends_sha256``."""
    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, None
        for batch in batches:
            done = []
            for now, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                if digest is not None and now == node:
                    digest.update(b",")
                else:
                    if digest is not None:
                        done.append((node, digest.hexdigest()))
                    node, digest = now, hashlib.sha256()
                digest.update(ids.encode())
            yield to_batch(done)
        if digest is not None:
            yield to_batch([(node, digest.hexdigest())])

    def to_batch(rows: list[tuple[bytes, str]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.binary()), pa.array([r[1] for r in rows], pa.string())], names=["node", "ends_sha256"])

    ordered = lists.repartition("node").sortWithinPartitions("node", "first_id")
    return ordered.select("node", "ids").mapInArrow(digests, "node binary, ends_sha256 string")


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every different beginning of the conversations in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``) as a node.

    A node at depth d stands for d turns with equal roles and texts; the root has depth 0 and stands for all
    conversations. Returns one row per node: ``conv_id`` (the smallest that starts with it), ``depth``,
    ``parent_conv_id`` (the parent's ``conv_id``, null for the root), ``n_convs`` (conversations that start with it),
    ``n_children``, ``n_leaves`` (nodes without children in its subtree), ``saved_tokens`` (characters of last texts in
    its subtree that need not be repeated) and ``ends_sha256`` (of the list of conversations that end there).

    ``conversations`` may name (``conv_id``) conversations without turns, which end at the root. Null roles and texts
    are empty, repeated turns stay, rows with a null ``conv_id`` take no part and other columns are not read. Without
    any conversation there is no node.
    """
    prefixes = written(named_prefixes(turns), "prefixes")
    ends = prefixes.where("last").select("conv_id", "node", (F.col("before") + F.col("chars")).alias("total"))
    if conversations is not None:
        silent = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long")).distinct().join(ends, "conv_id", "left_anti")
        ends = written(ends.unionByName(silent.select("conv_id", F.lit(ROOT).alias("node"), F.lit(0).cast("long").alias("total"))), "ends")
    # Identical conversations become one sequence with a weight, named by its smallest conversation.
    sequences = ends.groupBy("node", "total").agg(F.count("*").alias("weight"), F.min("conv_id").alias("conv_id"))
    sequences = written(sequences, "sequences")
    continued = prefixes.select(F.col("parent").alias("node")).distinct()
    leaves = sequences.join(continued, "node", "left_anti").select("conv_id", F.lit(1).alias("leaf"))
    weighted = sequences.drop("node").join(leaves, "conv_id", "left").fillna(0, "leaf")

    place = ["node", "parent", "depth", "before", "chars"]
    below = prefixes.select("conv_id", *place).join(weighted, "conv_id")
    zero = F.lit(0).cast("long")
    at_root = weighted.withColumns({"node": F.lit(ROOT), "parent": F.lit(None).cast("binary"), "depth": zero, "before": zero, "chars": zero})
    paths = written(below.unionByName(at_root), "weighted-prefixes")
    rest = F.col("total") - F.col("before")
    nodes = written(paths.groupBy(*place).agg(
        F.min("conv_id").alias("conv_id"), F.sum("weight").alias("n_convs"), F.sum("leaf").alias("n_leaves"),
        F.sum(F.col("weight") * rest).alias("all_chars")), "nodes")

    # The nodes named after a sequence are the end of its path, so each node's text is counted once along that path.
    own = nodes.groupBy("conv_id").agg(F.min("before").alias("own_from"))
    once = paths.join(own, "conv_id").groupBy("node").agg(F.sum(F.col("total") - F.greatest("before", "own_from")).alias("once_chars"))
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    known = nodes.join(once, "node").join(children, "node", "left").join(end_digests(end_lists(ends)), "node", "left")
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return known.join(parents, "parent", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", zero).alias("n_children"), "n_leaves",
        (F.col("all_chars") - F.col("once_chars")).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"))
