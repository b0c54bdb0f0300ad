"""Language identification by cross-parsing: the language whose labelled text explains a document in fewest phrases.

A suffix automaton of each language's sample follows a document letter by letter. Where no longer match exists, a
phrase ends and the next one starts. Few phrases mean that the document reuses long pieces of that language.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedhouse.llm.buffers import text_slices, unused

#: Labelled documents and letters per language that the automata are built from.
SAMPLE_DOCUMENTS = 400
SAMPLE_LETTERS = 60_000
#: Letters of a document that are parsed in one go; a phrase does not cross the border of two segments.
SEGMENT = 256
UNDETERMINED = "und"


def letter_classes(data: np.ndarray) -> np.ndarray:
    """Bytes with A-Z in lower case and every other ASCII byte but a-z as a blank; runs of blanks become one."""
    table = np.arange(256, dtype=np.uint8)
    table[:128] = 32
    table[97:123] = np.arange(97, 123)
    table[65:91] = np.arange(97, 123)
    return table[data]


def suffix_automaton(sample: np.ndarray, classes: int) -> np.ndarray:
    """Transitions of the sample's suffix automaton as one flat table that never fails.

    Entry ``state * classes + letter`` holds ``2 * next_state * classes``, plus 1 where no match could be extended: a
    phrase ends and ``next_state`` is where the letter leads from the start. The last letter class is padding, which
    changes nothing.
    """
    nxt: list[dict[int, int]] = [{}]
    link, length = [-1], [0]
    last = 0
    for c in sample.tolist():
        cur = len(nxt)
        nxt.append({})
        length.append(length[last] + 1)
        link.append(0)
        p = last
        while p != -1 and c not in nxt[p]:
            nxt[p][c] = cur
            p = link[p]
        if p != -1:
            q = nxt[p][c]
            if length[p] + 1 == length[q]:
                link[cur] = q
            else:
                clone = len(nxt)
                nxt.append(dict(nxt[q]))
                length.append(length[p] + 1)
                link.append(link[q])
                while p != -1 and nxt[p].get(c) == q:
                    nxt[p][c] = clone
                    p = link[p]
                link[q] = link[cur] = clone
        last = cur
    start = np.zeros(classes, np.int32)
    for c, q in nxt[0].items():
        start[c] = 2 * q * classes
    table = np.tile(start | 1, (len(nxt), 1))
    for state, edges in enumerate(nxt):
        for c, q in edges.items():
            table[state, c] = 2 * q * classes
    table[:, classes - 1] = 2 * np.arange(len(nxt), dtype=np.int32) * classes
    return table.ravel()


def segments(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Documents' letters cut into rows of ``SEGMENT`` bytes, the document of each row, and letters per document.

    The result's bytes are letter classes of :func:`letter_classes`, padded with 0.
    """
    doc = np.repeat(np.arange(len(starts)), ends - starts)
    text = letter_classes(data)
    keep = np.ones(len(text), bool)
    keep[1:] = (text[1:] != 32) | (text[:-1] != 32) | (doc[1:] != doc[:-1])
    text, doc = text[keep], doc[keep]
    letters = np.bincount(doc, minlength=len(starts))
    rows = -(-letters // SEGMENT)
    first_row, first_letter = np.cumsum(rows) - rows, np.cumsum(letters) - letters
    table = np.zeros(int(rows.sum()) * SEGMENT, np.uint8)
    table[np.arange(len(text)) + (first_row * SEGMENT - first_letter)[doc]] = text
    return table.reshape(-1, SEGMENT), np.repeat(np.arange(len(starts)), rows), letters


class CrossParser:
    """Suffix automata of several languages over one alphabet."""

    def __init__(self, samples: dict[str, bytes]):
        self.languages = sorted(samples)
        cleaned = {}
        for name in self.languages:
            data = np.frombuffer(samples[name], np.uint8)
            table, _, letters = segments(data, np.array([0]), np.array([len(data)]))
            cleaned[name] = table.ravel()[: int(letters[0])]
        seen = np.unique(np.concatenate([np.zeros(0, np.uint8), *cleaned.values()]))
        self.alphabet = np.full(256, len(seen), np.uint8)  # bytes that no sample holds match nothing
        self.alphabet[seen] = np.arange(len(seen))
        self.alphabet[0] = len(seen) + 1
        self.automata = [suffix_automaton(self.alphabet[cleaned[name]], len(seen) + 2) for name in self.languages]
        self.sizes = np.array([max(2, len(cleaned[name])) for name in self.languages])

    def entropies(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Bits per letter of each document (row) under each language (column): phrases * log2(sample) / letters."""
        table, doc, letters = segments(data, starts, ends)
        steps = np.ascontiguousarray(self.alphabet[table].T).astype(np.int32)
        result = np.empty((len(starts), len(self.languages)))
        for k, automaton in enumerate(self.automata):
            state, phrases = np.zeros(len(doc), np.int32), np.ones(len(doc), np.int32)
            for letter in steps:
                reached = automaton[state + letter]
                phrases += reached & 1
                state = reached >> 1
            result[:, k] = np.bincount(doc, phrases, len(starts)) * np.log2(self.sizes[k])
        return result / np.maximum(letters, 1)[:, None]


def language_samples(labelled: DataFrame, documents: int = SAMPLE_DOCUMENTS, letters: int = SAMPLE_LETTERS) -> dict[str, bytes]:
    """Text of each language: whole different documents in hash order, until ``letters`` bytes or ``documents`` rows.

    The sample is bounded by both parameters for each language, so it fits the driver at any input size. Short
    documents come first among the sampled rows, which spreads the sample over more documents.
    """
    order = Window.partitionBy("lang").orderBy("h")
    picked = (
        labelled.where(F.col("lang").isNotNull() & F.col("text").rlike("\\p{L}"))
        .select("lang", F.xxhash64("text").alias("h"), F.least(F.length("text"), F.lit(letters)).alias("size"), "text")
    )
    chosen = (
        picked.groupBy("lang", "h").agg(F.min("size").alias("size"))
        .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= documents)
        .withColumn("before", F.sum("size").over(Window.partitionBy("lang").orderBy("size", "h")))
        .where((F.col("before") - F.col("size")) < letters)
        .select("lang", "h", (F.lit(letters) - F.col("before") + F.col("size")).cast("int").alias("room"))
    )
    # The last text is cut where the sample is full.
    rows = picked.join(F.broadcast(chosen), ["lang", "h"]).groupBy("lang", "h").agg(F.first(F.left("text", "room")).alias("text")).orderBy("lang", "h")
    samples: dict[str, list[str]] = {}
    for row in rows.toLocalIterator():
        samples.setdefault(row["lang"], []).append(row["text"])
    return {name: "\n".join(texts).encode() for name, texts in samples.items()}


def identify_languages(docs: DataFrame, labelled: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Predict the language of every whole text in ``docs`` from the samples in ``labelled`` (``text``, ``lang``).

    Returns the columns named in ``keep`` (``doc_id`` unless given) with ``lang_pred`` and ``score``. The score is
    one minus the winner's bits per letter over the runner-up's: 0 for a tie, near 1 for a clear case. Ties go to the
    name that sorts first. A null text, or one without a letter, is ``und`` with score 0, as is every text when
    nothing is labelled. Repeated rows are predicted alike. Other columns of either table are not read; columns in
    ``keep`` that are named like the results are replaced.
    """
    keep = ["doc_id"] if keep is None else [name for name in keep if name.lower() not in ("lang_pred", "score")]
    parser = CrossParser(language_samples(labelled))
    shared = docs.sparkSession.sparkContext.broadcast(parser)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cross = shared.value
        names = np.array([*cross.languages, UNDETERMINED], object)
        for batch in batches:
            readable = batch.column(len(sent)).to_numpy(zero_copy_only=False).astype(bool)
            best, score = np.full(len(batch), len(names) - 1), np.zeros(len(batch))
            for part in text_slices(batch.column(text_at)) if cross.languages else ():
                bits = cross.entropies(part.data, part.starts, part.ends)
                best[part.first : part.last] = bits.argmin(axis=1)
                ranked = np.sort(bits, axis=1)
                if len(cross.languages) > 1:
                    score[part.first : part.last] = 1 - ranked[:, 0] / np.maximum(ranked[:, 1], 1e-9)
                else:
                    score[part.first : part.last] = 1.0
            best[~readable], score[~readable] = len(names) - 1, 0
            columns = batch.columns[: len(keep)]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(names[best], pa.string()), pa.array(np.clip(score, 0, 1))], names=out.names)

    out = docs.select(*keep).limit(0).withColumns({"lang_pred": F.lit(""), "score": F.lit(0.0)}).schema
    sent = keep if "text" in keep else [*keep, "text"]
    text_at = sent.index("text")
    has_letter = F.coalesce(F.col("text").rlike("\\p{L}"), F.lit(False)).alias(unused("has_letter", sent))
    return docs.select(*sent, has_letter).mapInArrow(predict, out)


def in_fold(folds: int, fold: int) -> Column:
    """Whether a document belongs to the numbered fold of a split by CRC-32 of its id; null ids belong to none."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(False))


def document_languages(spark, root: str) -> DataFrame:
    """Predict the language of every document from the labels of three quarters of them."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    held_out = in_fold(4, 2)
    found = identify_languages(docs, docs.where(~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
