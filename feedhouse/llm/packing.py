"""Best-fit packing of tokenized documents into sequences of fixed length, planned over the histogram of lengths."""

from __future__ import annotations

import os
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedhouse.llm.buffers import text_slices, written

SEQUENCE_TOKENS = 4096
#: Words whose token ids a process remembers; the first ones it meets are mostly the frequent ones.
REMEMBERED_WORDS = 400_000
TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_TEXT = 1


#: Stands between words that are tokenized in one call; a character that hardly occurs in text and is one token.
MARK = "\x01"


#: Words that are tokenized in one call.
WORDS_A_CALL = 20_000
#: Bytes of text whose words are looked up together; a longer document is handled alone.
LOOKED_UP_BYTES = 1 << 20
#: ASCII punctuation that ends a word. Special tokens such as "<|name|>" hold none of these before their end.
CLOSING = r"([a-z0-9])([!-&(-/:-@\[-`{}~]+)(\s|$)"


def ids_of_words(tokenizer, words: list[str]) -> dict[str, bytes]:
    """Token ids of each word. One call for many words joined by ``MARK`` costs a third of a call for each."""
    plain, marked = [word for word in words if MARK not in word], [word for word in words if MARK in word]
    runs = [plain[at : at + WORDS_A_CALL] for at in range(0, len(plain), WORDS_A_CALL)]
    mark, *found = (np.array(ids.ids, "<u4") for ids in tokenizer.encode_batch_fast([MARK, *marked, *(f" {MARK} ".join(run) for run in runs)], add_special_tokens=False))
    known = dict(zip(marked, map(np.ndarray.tobytes, found), strict=False))
    for run, joined in zip(runs, found[len(marked) :], strict=True):
        ends = np.flatnonzero(joined == mark[0])
        known.update(zip(run, (joined[a:b].tobytes() for a, b in zip([0, *(ends + 1)], [*ends, len(joined)], strict=True)), strict=True))
    return known


def split_words(texts: pa.Array) -> pa.ListArray:
    """The words of each text, with ASCII letters in lower case and punctuation at a word's end as a word of its own.

    That leaves far fewer different words to tokenize. Texts that may hold special tokens keep their words as they are.
    """
    texts = pc.fill_null(texts, "")
    plain = pc.replace_substring_regex(pc.ascii_lower(texts), CLOSING, r"\1 \2\3")
    return pc.split_pattern(pc.replace_substring(pc.if_else(pc.match_substring(texts, "<|"), texts, plain), "\n", " "), " ")


def token_ids(texts: pa.Array, tokenizer, known: dict[str, bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all texts, joined, and where each text ends. Words that are new are added to ``known`` while it has room."""
    words = split_words(texts)
    coded = words.flatten().dictionary_encode()
    different = coded.dictionary.to_pylist()
    new = [word for word in different if word not in known]
    found = ids_of_words(tokenizer, new) if new else {}
    ids = [known[word] if word in known else found[word] for word in different]
    if len(known) < REMEMBERED_WORDS:
        known.update(found)
    pool, sizes = np.frombuffer(b"".join(ids), "<u4"), np.fromiter(map(len, ids), np.int64, len(ids)) // 4
    word = coded.indices.to_numpy(zero_copy_only=False)
    counts = sizes[word]
    ends = np.concatenate([[0], np.cumsum(counts)])
    from_pool = np.repeat((np.cumsum(sizes) - sizes)[word] - ends[:-1], counts)
    from_pool += np.arange(ends[-1])
    offsets = words.offsets.to_numpy() - words.offsets[0].as_py()
    return pool[from_pool], ends[offsets[1:]]


@lru_cache(maxsize=1)
def remembered(tokenizer_json: str) -> tuple:
    """A tokenizer and the words that this process knows already, kept from task to task."""
    from tokenizers import Tokenizer

    return Tokenizer.from_str(tokenizer_json), {"": b""}


def token_pieces(docs: DataFrame, tokenizer_json: str, end_id: int = END_OF_TEXT, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Tokenize whole documents, end each with ``end_id``, and cut those over ``capacity`` tokens into pieces.

    ``tokenizer_json`` is the content of a tokenizer file that lower-cases text and whose tokens span neither white space
    nor the border of a word and its punctuation, so each word is tokenized once and remembered. Returns one row per
    piece: ``doc_id``, ``piece`` (from 0), ``start`` (tokens of the document before it), ``length`` and ``ids`` (unsigned
    32-bit little-endian token ids, joined). A null or empty text is one piece holding only ``end_id``. Repeated rows give
    repeated pieces. Other columns are not read.
    """
    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, known = remembered(tokenizer_json)
        end, step = np.uint32(end_id).tobytes(), 4 * capacity
        for batch in batches:
            doc_ids = batch.column(0).to_pylist()
            for part in text_slices(batch.column(1), LOOKED_UP_BYTES):
                found, ends = token_ids(batch.column(1).slice(part.first, part.last - part.first), tokenizer, known)
                rows: list[tuple] = []
                for doc_id, a, b in zip(doc_ids[part.first : part.last], [0, *ends[:-1]], ends, strict=True):
                    ids = found[a:b].tobytes() + end
                    rows += [(doc_id, at // step, at // 4, min(step, len(ids) - at) // 4, ids[at : at + step]) for at in range(0, len(ids), step)]
                yield to_batch(rows)

    def to_batch(rows: list[tuple]) -> pa.RecordBatch:
        kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary())
        columns = [pa.array(values, kind) for values, kind in zip(zip(*rows, strict=True), kinds, strict=True)]
        return pa.RecordBatch.from_arrays(columns, names=["doc_id", "piece", "start", "length", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(pieces, "doc_id long, piece int, start long, length long, ids binary")


def plan_slots(histogram: dict[int, int], capacity: int = SEQUENCE_TOKENS) -> np.ndarray:
    """Best-fit decreasing over counts: which sequences take the pieces of each length.

    Sequences with the same free space form ranges, and a range takes as many equal pieces at once as it has
    sequences. Returns rows of (length, first rank, first sequence, offset), sorted by length and rank: the piece with
    rank ``r`` among those of its length goes to sequence ``first sequence + r - first rank``. The work depends on the
    number of different lengths, not on the number of pieces.
    """
    free: list[int] = []  # sorted; open holds the ranges of sequences with that much space
    open_ranges: dict[int, list[tuple[int, int]]] = {}
    slots: list[tuple[int, int, int, int]] = []
    sequences = 0

    def put(space: int, first: int, count: int) -> None:
        if space and count:
            if space not in open_ranges:
                insort(free, space)
                open_ranges[space] = []
            open_ranges[space].append((first, count))

    for length in sorted(histogram, reverse=True):
        rank, left = 0, histogram[length]
        while left:
            at = bisect_left(free, length)
            if at == len(free):
                opened = max(1, left // (capacity // length))
                put(capacity, sequences, opened)
                sequences += opened
                continue
            space = free[at]
            first, count = open_ranges[space].pop()
            if not open_ranges[space]:
                del open_ranges[space], free[at]
            taken = min(left, count)
            slots.append((length, rank, first, capacity - space))
            put(space, first + taken, count - taken)
            put(space - length, first, taken)
            rank, left = rank + taken, left - taken
    return np.array(sorted(slots), np.int64).reshape(-1, 4)


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Give each piece its place: adds ``sequence_id`` and ``offset`` to a table with ``doc_id``, ``piece``, ``length``.

    Pieces of one length are numbered in buckets by hash, so a length that many pieces share is never numbered by one
    task. The driver holds a count for each length and bucket, which ``capacity`` bounds. ``pieces`` is read twice and
    must give the same rows each time. Columns named ``sequence_id`` or ``offset`` are replaced.
    """
    spark = pieces.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    columns = [name for name in pieces.columns if name.lower() not in ("sequence_id", "offset")]
    keyed = pieces.select(*columns, F.pmod(F.xxhash64("doc_id", "piece"), F.lit(buckets)).alias("_bucket"))
    counts = np.zeros((capacity + 1, buckets), np.int64)
    for length, bucket, count in keyed.groupBy("length", "_bucket").count().collect():
        counts[length, bucket] = count
    before = np.cumsum(counts, axis=1) - counts
    plan = plan_slots({int(n): int(counts[n].sum()) for n in np.flatnonzero(counts.sum(axis=1))}, capacity)
    shared = spark.sparkContext.broadcast((before, plan))
    order = Window.partitionBy("length", "_bucket").orderBy("doc_id", "piece")

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before, plan = shared.value
        #: Length and rank as one sortable number; a rank stays below 2 ** 48.
        keys = (plan[:, 0] << 48) + plan[:, 1]
        for batch in batches:
            length, bucket, number = (batch.column(name).to_numpy() for name in ("length", "_bucket", "_number"))
            rank = before[length, bucket] + number - 1
            slot = np.searchsorted(keys, (length << 48) + rank, side="right") - 1
            placed = [pa.array(plan[slot, 2] + rank - plan[slot, 1]), pa.array(plan[slot, 3])]
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(columns)], *placed], names=out.names)

    out = pieces.select(*columns).limit(0).withColumns({"sequence_id": F.lit(0).cast("long"), "offset": F.lit(0).cast("long")}).schema
    numbered = keyed.withColumn("_number", F.row_number().over(order).cast("long"))
    return numbered.mapInArrow(place, out)


def pack_documents(docs: DataFrame, tokenizer_folder: str | None = None, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Tokenize documents and place every piece; token ids are kept as their CRC-32 checksum, ``ids_crc32``.

    The tokenizer file is read once, on the driver, from ``tokenizer_folder`` (by default ``$TOKENIZER_DIR``).
    """
    with open(os.path.join(tokenizer_folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        pieces = token_pieces(docs, file.read(), capacity=capacity)
    return pack_pieces(written(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), "token-pieces"), capacity)


def packed_documents(spark, root: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens."""
    return pack_documents(spark.read.parquet(f"{root}/documents.parquet"))
