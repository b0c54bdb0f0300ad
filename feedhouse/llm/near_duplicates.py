"""Near-duplicate documents by the similarity of their word shingles, found with SetSketch registers."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedhouse.llm.buffers import text_slices, written
from feedhouse.llm.components import components, relabel
from feedhouse.llm.shingles import BAND_ROWS, BANDS, REGISTERS, bands, likely_similarity, may_reach, mixed, registers, shingle_sets

#: Standard errors that an estimate may lie below the threshold before a pair is given up.
MARGIN = 5
#: Documents of a block when all members of a band are compared.
BLOCK_MEMBERS = 512
SHINGLE_WORDS, SIMILARITY = 5, 80


def set_names(hashes: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> list[bytes | None]:
    """A 128-bit name for each set, equal for equal sets; an empty set has none."""
    filled = np.flatnonzero(sizes)
    names: list[bytes | None] = [None] * len(sizes)
    if len(filled):
        sums = [np.add.reduceat(mixed(hashes + np.uint64(salt)), starts[filled]) for salt in (1, 2)]
        for i, name in zip(filled, np.column_stack(sums), strict=True):
            names[i] = name.tobytes()
    return names


def sketch(docs: DataFrame, words: int) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``text_key``, ``n_shingles``, ``node`` (name of the set), ``keys`` and ``registers``."""
    def sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column(2)):
                sets = shingle_sets(part, words)
                values = registers(sets)
                keys = pa.ListArray.from_arrays(np.arange(0, len(values) * BANDS + 1, BANDS, np.int32), pa.array(bands(values).view(np.int64).ravel()))
                stored = pa.array([row.tobytes() for row in values], pa.binary())
                own = [batch.column(i).slice(part.first, part.last - part.first) for i in (0, 1)]
                yield pa.RecordBatch.from_arrays([*own, pa.array(sets.sizes, pa.int64()), pa.array(set_names(*sets), pa.binary()), keys, stored], names=names)

    names = ["doc_id", "text_key", "n_shingles", "node", "keys", "registers"]
    rows = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), "text")
    return rows.mapInArrow(sketches, "doc_id long, text_key long, n_shingles long, node binary, keys array<long>, registers binary")


def shingle_table(docs: DataFrame, wanted: DataFrame, words: int) -> DataFrame:
    """The full shingle sets (``node``, ``hashes``) of the documents whose ``text_key`` is in ``wanted``."""
    def sets_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column(0)):
                sets = shingle_sets(part, words)
                hashes = [sets.hashes[start : start + size].tobytes() for start, size in zip(sets.starts, sets.sizes, strict=True)]
                yield pa.RecordBatch.from_arrays([pa.array(set_names(*sets), pa.binary()), pa.array(hashes, pa.binary())], names=["node", "hashes"])

    texts = docs.select(F.xxhash64("text").alias("text_key"), "text").join(wanted.select("text_key"), "text_key", "left_semi")
    return texts.dropDuplicates(["text_key"]).select("text").mapInArrow(sets_of, "node binary, hashes binary")


def links_among(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) whose full sets have a Jaccard similarity of at least ``percent`` / 100."""
    def confirm(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            keep = []
            for a, b in zip(frame["hashes_a"], frame["hashes_b"], strict=True):
                both = np.concatenate([np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)])
                both.sort(kind="stable")
                shared = int((both[1:] == both[:-1]).sum())
                keep.append(100 * shared >= percent * (len(both) - shared))
            yield frame.loc[keep, ["a", "b"]]

    left, right = (sets.select(F.col("node").alias(side), F.col("hashes").alias(f"hashes_{side}")) for side in "ab")
    return pairs.select("a", "b").join(left, "a").join(right, "b").mapInPandas(confirm, "a binary, b binary")


def lowest_estimate(percent: int) -> float:
    similarity = percent / 100
    return similarity - MARGIN * (similarity * (1 - similarity) / REGISTERS) ** 0.5


def estimated(pairs: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """Pairs that may be similar enough, with their likely similarity."""
    def estimate(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            a, b = (np.frombuffer(b"".join(frame[name]), np.uint16).reshape(-1, REGISTERS) for name in ("registers_a", "registers_b"))
            frame["likely"] = likely_similarity(a, b, frame["n_a"].to_numpy(), frame["n_b"].to_numpy())
            yield frame.loc[frame["likely"] >= lowest_estimate(percent), ["a", "b", "likely"]]

    left, right = (nodes.select(F.col("node").alias(s), F.col("registers").alias(f"registers_{s}"), F.col("n_shingles").alias(f"n_{s}")) for s in "ab")
    return pairs.join(left, "a").join(right, "b").mapInPandas(estimate, "a binary, b binary, likely double")


def overlap(a: frozenset, b: frozenset, percent: int) -> bool:
    shared = len(a & b)
    return 100 * shared >= percent * (len(a) + len(b) - shared)


def links_across(members: DataFrame, details: DataFrame, percent: int) -> DataFrame:
    """Links between different components among all members of each band key, enough of them to join the components.

    Members (``key``, ``band``, ``node``, ``component``) of bands with several components get their ``registers`` and
    ``hashes`` from ``details`` and meet in blocks of about ``BLOCK_MEMBERS``, each block also with itself. Bands of two
    are left out, since each member has met its band's centre before. Two members are compared in the first
    band that they share. Where their registers allow the threshold, their full sets decide on the spot.
    """
    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for band, one, other in zip(frame["band"], frame["members_a"], frame["members_b"], strict=True):
                rows = [*one, *(other if other is not None else ())]
                leader = list(range(len(rows)))
                known: dict[bytes, int] = {}
                for i, row in enumerate(rows):
                    leader[i] = known.setdefault(row["component"], i)
                codes, sets = np.array(leader), {}
                columns = codes[len(one) :] if other is not None else codes
                left, right = np.nonzero(codes[: len(one), None] != columns)
                if other is None:
                    left, right = left[left < right], right[left < right]
                else:
                    right += len(one)
                sketches = np.frombuffer(b"".join(row["registers"] for row in rows), np.uint16).reshape(-1, REGISTERS)
                sizes, found = np.array([len(row["hashes"]) // 8 for row in rows]), []
                for start in range(0, len(left), 50_000):
                    i, j = left[start : start + 50_000], right[start : start + 50_000]
                    first = (sketches[i] == sketches[j]).reshape(-1, BANDS, BAND_ROWS).all(axis=2).argmax(axis=1) == band
                    i, j = i[first], j[first]
                    likely = may_reach(sketches[i], sketches[j], sizes[i], sizes[j], lowest_estimate(percent))
                    for x, y in zip(i[likely].tolist(), j[likely].tolist(), strict=True):
                        top_x, top_y = find(leader, x), find(leader, y)
                        if top_x == top_y:
                            continue
                        for node in (x, y):
                            if node not in sets:
                                sets[node] = frozenset(np.frombuffer(rows[node]["hashes"], np.uint64).tolist())
                        if overlap(sets[x], sets[y], percent):
                            leader[top_x] = top_y
                            found.append((rows[x]["node"], rows[y]["node"]))
                yield pd.DataFrame(found, columns=["a", "b"])

    mixed_keys = members.groupBy("key").agg(F.count("*").alias("n"), F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high and n > 2")
    split = members.join(mixed_keys.select("key", "n"), "key").join(details, "node").withColumn("block", F.pmod(F.xxhash64("node"), F.ceil(F.col("n") / BLOCK_MEMBERS)))
    blocks = written(
        split.groupBy("key", "n", "band", "block").agg(F.collect_list(F.struct("node", "component", "registers", "hashes")).alias("members"),
                                                  F.min("component").alias("low"), F.max("component").alias("high")), "blocks")
    alone = blocks.where("low <> high").select("band", F.col("members").alias("members_a"), F.lit(None).cast(blocks.schema["members"].dataType).alias("members_b"))
    several = blocks.where(f"n > {BLOCK_MEMBERS}")
    other = several.select("key", *(F.col(name).alias(f"{name}_b") for name in ("block", "members", "low", "high")))
    met = several.join(other, "key").where("block < block_b and not (low = high and low_b = high_b and low = low_b)")
    met = alone.unionByName(met.select("band", F.col("members").alias("members_a"), "members_b"))
    return met.mapInPandas(compare, "a binary, b binary")


def find(leader: list[int], i: int) -> int:
    """The row that stands for the component of row ``i``."""
    while leader[i] != i:
        leader[i] = leader[leader[i]]
        i = leader[i]
    return i


def labelled_documents(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``text_key``, ``n_shingles`` and ``component`` (null without shingles).

    Equal sets become one node first. Nodes that agree on a band of registers are candidates: each one meets one
    member of its band, chosen by hash, then, where a band still holds several components, all members of other
    components. A pair goes on if the likelihood of its registers allows the threshold, and full sets decide.
    """
    rows = written(sketch(docs, words), "sketches")
    nodes = written(rows.where("node is not null").groupBy("node")
                    .agg(*(F.first(name).alias(name) for name in ("text_key", "n_shingles", "keys", "registers"))), "nodes")
    keyed = nodes.select("node", F.posexplode("keys").alias("band", "key"))
    centres = keyed.groupBy("key").agg(F.count("*").alias("n"), F.min_by("node", F.xxhash64("key", "node")).alias("centre")).where("n > 1")
    shared = written(keyed.join(centres.select("key", "centre"), "key"), "shared-bands")
    wanted = nodes.join(shared.select("node").distinct(), "node", "left_semi")
    sets = written(shingle_table(docs, wanted, words), "shingle-sets")
    pairs = shared.where("node <> centre").select(F.col("centre").alias("a"), F.col("node").alias("b")).distinct()
    pairs = written(estimated(pairs, nodes, percent), "pairs")

    best = pairs.groupBy("b").agg(F.max_by("a", "likely").alias("a")).select("a", "b")
    labels = components(links_among(best, sets, percent))
    rest = links_among(across(pairs, labels).join(best, ["a", "b"], "left_anti"), sets, percent)
    labels = merged(labels, rest)
    members = shared.select("key", "band", "node").join(labels, "node", "left").withColumn("component", F.coalesce("component", "node"))
    details = nodes.select("node", "registers").join(sets, "node")
    labels = merged(labels, links_across(members, details, percent))

    labelled = rows.select("doc_id", "text_key", "n_shingles", "node").join(labels, "node", "left")
    return written(labelled.withColumn("component", F.coalesce("component", "node")).drop("node"), "labelled")


def near_duplicate_groups(docs: DataFrame, words: int = SHINGLE_WORDS, percent: int = SIMILARITY) -> DataFrame:
    """Group documents whose sets of ``words``-word shingles share at least ``percent`` % of their union.

    Returns one row per row of ``docs``: ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id that a chain
    of links reaches. A null or empty text has no shingles and its own id. Repeated rows and equal sets share a
    component; a row with a null id takes the component of its text. Other columns are not read.
    """
    labelled = labelled_documents(docs, words, percent)
    smallest = labelled.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return labelled.join(smallest, "component", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def drop_near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, percent: int = SIMILARITY) -> DataFrame:
    """Keep one document of each near-duplicate group, the one with the smallest id, and every text without words.

    Returns the columns of ``docs``. Of rows repeated with id and text, one stays.
    """
    labelled = labelled_documents(docs, words, percent)
    kept = labelled.groupBy(F.coalesce("component", F.struct("doc_id", "text_key").cast("string").cast("binary")).alias("group"))
    kept = written(kept.agg(F.min(F.struct("doc_id", "text_key")).alias("first")).select(F.col("first.doc_id").alias("_id"), F.col("first.text_key").alias("_text_key")), "kept")
    keyed = docs.withColumn("_key", F.xxhash64("text"))
    chosen = keyed.join(kept, (F.col("_key") == F.col("_text_key")) & F.col("doc_id").eqNullSafe(F.col("_id")))
    return chosen.dropDuplicates(["doc_id", "_key"]).select(*docs.columns)


def across(pairs: DataFrame, labels: DataFrame) -> DataFrame:
    """Pairs whose ends lie in different components, with these components as ``component_a`` and ``component_b``."""
    left, right = (labels.select(F.col("node").alias(side), F.col("component").alias(f"component_{side}")) for side in "ab")
    named = pairs.select("a", "b").join(left, "a", "left").join(right, "b", "left")
    return named.select("a", "b", *(F.coalesce(f"component_{s}", s).alias(f"component_{s}") for s in "ab")).where("component_a <> component_b")


def merged(labels: DataFrame, links: DataFrame) -> DataFrame:
    """Labels after further links have joined components."""
    found = across(written(links, "further-links"), labels)
    return relabel(labels, components(found.select(F.col("component_a").alias("a"), F.col("component_b").alias("b"))))


def duplicate_documents(spark, root: str) -> DataFrame:
    """Near-duplicate groups of all documents by two-word shingles; each group keeps its smallest id."""
    groups = near_duplicate_groups(spark.read.parquet(f"{root}/documents.parquet"), words=2)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))
