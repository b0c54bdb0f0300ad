"""Removing long passages that occur more than once in the corpus, byte by byte.

Every string of ``length`` bytes belongs to one anchor: the 32 bytes inside it with the smallest hash. Equal strings
have equal anchors at equal places, so repeats can only be found among pieces of text around one anchor. Pieces whose
surroundings differ are compared exactly with a run-compressed index.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedhouse.llm.buffers import TextSlice, long_text_windows, text_slices, unused, written
from feedhouse.llm.run_index import RunIndex
from feedhouse.llm.shingles import BYTE_BASE, INVERSE_BASE, mixed, powers

REPEAT_BYTES = 200
#: Bytes of text whose anchors are found at a time; each takes about 100 bytes of memory.
ANCHORED_BYTES = 1 << 18
ANCHOR_BYTES = 32
#: Bytes of different pieces that share one index, unless a single anchor has more.
INDEX_BYTES = 1 << 17
#: Bits of a sort key that hold a place in a text; the others hold an anchor's hash.
PLACE_BITS = np.uint64(31)

_rng = np.random.default_rng(29)
BYTE_VALUES = _rng.integers(1, 1 << 63, 256, np.uint64)


def anchored_pieces(part: TextSlice, length: int) -> tuple[np.ndarray, ...]:
    """Runs of strings with one anchor: document in the slice, anchor hash, piece hash, and first and last start.

    The piece hash covers the bytes from the first start to the end of the last string, and where the anchor lies.
    """
    data, empty = part.data, (np.zeros(0, np.int64),) * 5
    if len(data) < length:
        return empty
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(BYTE_VALUES[data] * powers(BYTE_BASE, len(data)), dtype=np.uint64)])
    inverse = powers(INVERSE_BASE, len(data))
    count = len(data) - ANCHOR_BYTES + 1
    anchors = mixed((sums[ANCHOR_BYTES:] - sums[:count]) * inverse[:count])
    width = length - ANCHOR_BYTES + 1
    keys = np.full(-(-count // width) * width, np.iinfo(np.uint64).max)
    keys[:count] = (anchors >> PLACE_BITS << PLACE_BITS) | np.arange(count, dtype=np.uint64)
    blocks = keys.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    starts = len(data) - length + 1
    chosen = np.minimum(behind[:starts], ahead[width - 1 : width - 1 + starts]) & ((np.uint64(1) << PLACE_BITS) - np.uint64(1))
    chosen = chosen.astype(np.int64)
    usable = np.zeros(len(data) + 1, np.int32)
    long = part.ends - part.starts >= length
    np.add.at(usable, part.starts[long], 1)
    np.add.at(usable, part.ends[long] - length + 1, -1)
    at = np.flatnonzero(np.cumsum(usable)[:starts])
    if not len(at):
        return empty
    doc = np.searchsorted(part.ends, at, side="right")
    new = np.ones(len(at) + 1, bool)
    new[1:-1] = (chosen[at[1:]] != chosen[at[:-1]]) | (doc[1:] != doc[:-1])
    edge = np.flatnonzero(new)
    low, high, doc = at[edge[:-1]], at[edge[1:] - 1], doc[edge[:-1]]
    place = chosen[low]
    whole = (sums[high + length] - sums[low]) * inverse[low]
    piece = mixed(whole + mixed(((place - low) * 65536 + high - low).astype(np.uint64)))
    offset = part.starts[doc]
    return doc, anchors[place].view(np.int64), piece.view(np.int64), low - offset, high - offset


def piece_table(docs: DataFrame, length: int) -> DataFrame:
    """All pieces of all texts: ``text_key``, ``anchor``, ``piece``, ``low`` and ``high``."""
    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(0).to_numpy()
            for rows in text_slices(batch.column(1), ANCHORED_BYTES):
                for part, at in long_text_windows(rows, ANCHORED_BYTES, length - 1):
                    doc, anchor, piece, low, high = anchored_pieces(part, length)
                    columns = [keys[part.first + doc], anchor, piece, (at + low).astype(np.int32), (at + high).astype(np.int32)]
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["text_key", "anchor", "piece", "low", "high"])

    return docs.select(F.xxhash64("text"), "text").mapInArrow(pieces, "text_key long, anchor long, piece long, low int, high int")


def indexed_repeats(pieces: DataFrame, length: int) -> DataFrame:
    """Which strings of different pieces (``anchor``, ``piece``, ``bytes``) occur more than once.

    Returns ``anchor``, ``piece``, ``from`` and ``to``: the first and last start of each run of repeated strings. The
    pieces of one anchor share an index.
    """
    names = ["anchor", "piece", "from", "to"]

    def runs(rows: list[tuple[int, int, bytes]]) -> pa.RecordBatch:
        sizes = np.array([len(text) + 1 for _, _, text in rows])
        ends = np.cumsum(sizes)
        inside = np.repeat(ends - length, sizes) > np.arange(ends[-1])
        matches = inside & (RunIndex.build([text for _, _, text in rows]).matching_statistics() >= length)
        edges = np.flatnonzero(np.diff(np.concatenate([[False], matches, [False]]).astype(np.int8)))
        low, high = edges[::2], edges[1::2] - 1
        starts = ends - sizes
        row = np.searchsorted(starts, low, side="right") - 1
        ids = np.array([(anchor, piece) for anchor, piece, _ in rows], np.int64)[row]
        columns = [ids[:, 0], ids[:, 1], (low - starts[row]).astype(np.int32), (high - starts[row]).astype(np.int32)]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=names)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0
        stream = (row for batch in batches for row in zip(*(batch.column(i).to_pylist() for i in range(3)), strict=True))
        for _, group in groupby(stream, key=lambda row: row[0]):
            rows = list(group)
            waiting += rows
            size += sum(len(row[2]) for row in rows)
            if size >= INDEX_BYTES:
                yield runs(waiting)
                waiting, size = [], 0
        if waiting:
            yield runs(waiting)

    ordered = pieces.select("anchor", "piece", "bytes").repartition("anchor").sortWithinPartitions("anchor", "piece")
    return ordered.mapInArrow(find, "anchor long, piece long, from int, to int")


def repeated_spans(docs: DataFrame, length: int = REPEAT_BYTES) -> DataFrame:
    """Where each text holds strings of ``length`` UTF-8 bytes that also start anywhere else, in it or another one.

    Returns ``text_key`` (``xxhash64`` of the text) and ``spans``: arrays of ``low`` and ``high``, the first byte and
    the one after the last, perhaps overlapping. Texts without repeats have no row. Repeated rows repeat each other.
    """
    pieces = written(piece_table(docs, length), "pieces")
    found = pieces.groupBy("anchor").agg(F.count("*").alias("n"), (F.min("piece") != F.max("piece")).alias("mixed")).where("n > 1")
    repeated = pieces.join(found.select("anchor", "mixed"), "anchor")
    repeated = written(repeated.groupBy("text_key", "anchor", "piece", "low", "high", "mixed").count(), "repeated-pieces")
    different = (repeated.where("mixed").groupBy("anchor", "piece")
                 .agg(F.sum("count").alias("copies"), F.min(F.struct("text_key", "low", "high")).alias("sample")))
    different = written(different.select("anchor", "piece", "copies", "sample.*"), "different-pieces")

    wanted = different.groupBy("text_key").agg(F.collect_list(F.struct("anchor", "piece", "low", "high")).alias("pieces"))
    texts = docs.select(F.xxhash64("text").alias("text_key"), F.encode("text", "UTF-8").alias("data")).join(wanted, "text_key")
    cut = texts.select("data", F.inline("pieces")).select("anchor", "piece", F.expr(f"substring(data, low + 1, high - low + {length})").alias("bytes"))
    partly = indexed_repeats(cut.dropDuplicates(["anchor", "piece"]), length)
    wholly = different.where("copies > 1").select("anchor", "piece", F.lit(0).alias("from"), (F.col("high") - F.col("low")).alias("to"))
    runs = written(partly.unionByName(wholly), "repeated-runs")

    whole = repeated.where("not mixed").select("text_key", "low", (F.col("high") + length).alias("high"))
    some = repeated.where("mixed").select("text_key", "anchor", "piece", F.col("low").alias("base")).join(runs, ["anchor", "piece"])
    some = some.select("text_key", (F.col("base") + F.col("from")).alias("low"), (F.col("base") + F.col("to") + length).alias("high"))
    return whole.unionByName(some).groupBy("text_key").agg(F.collect_set(F.struct("low", "high")).alias("spans"))


def remove_repeats(docs: DataFrame, length: int = REPEAT_BYTES) -> DataFrame:
    """Take repeated strings (:func:`repeated_spans`) out of every whole text, all their occurrences included.

    Returns the columns of ``docs`` with ``kept``, the remaining bytes, and ``removed``, an array of the maximal
    removed runs (``low``, ``high`` in bytes); columns of these names are replaced. A null text is treated as empty.
    """
    columns = [name for name in docs.columns if name.lower() not in ("kept", "removed")]
    spans = written(repeated_spans(docs, length), "spans")
    key, found = unused("text_key", columns), unused("spans", columns)
    joined = docs.select(*columns, F.xxhash64("text").alias(key)).join(spans.select(F.col("text_key").alias(key), F.col("spans").alias(found)), key, "left")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, removed = [], []
            for text, repeated in zip(batch.column("text"), batch.column(len(columns)), strict=True):
                data, runs = (text.as_py() or "").encode("utf-8", "surrogatepass"), merge(repeated.as_py() or [])
                ends = [0, *(end for run in runs for end in run), len(data)]
                kept.append(b"".join(data[a:b] for a, b in zip(ends[::2], ends[1::2], strict=True)))
                removed.append([{"low": low, "high": high} for low, high in runs])
            kinds = pa.binary(), pa.list_(pa.struct([("low", pa.int32()), ("high", pa.int32())]))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(kept, kinds[0]), pa.array(removed, kinds[1])], names=out.names)

    out = docs.select(*columns).limit(0).withColumns({"kept": F.lit(b""), "removed": F.expr("array(named_struct('low', 0, 'high', 0))")}).schema
    return joined.select(*columns, found).mapInArrow(cut, out)


def merge(spans: list[dict[str, int]]) -> list[tuple[int, int]]:
    """Join overlapping and touching spans."""
    runs: list[list[int]] = []
    for low, high in sorted((span["low"], span["high"]) for span in spans):
        if runs and low <= runs[-1][1]:
            runs[-1][1] = max(runs[-1][1], high)
        else:
            runs.append([low, high])
    return [(low, high) for low, high in runs]


def documents_without_repeats(spark, root: str) -> DataFrame:
    """What is left of each document without strings of 200 bytes that occur more than once."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, run: total + run["high"] - run["low"])
    return remove_repeats(docs).select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
