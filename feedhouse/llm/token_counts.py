"""Counting the tokens of a unigram tokenizer without building them."""

from __future__ import annotations

import math
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Words whose counts a task remembers.
REMEMBERED_WORDS = 400_000
VOCABULARY_FILE = "piece_bpe_32k.model"
SPACE = "▁"
#: How far the score of an unknown character lies below the lowest score of a piece, as unigram tokenizers set it.
UNKNOWN_PENALTY = 10.0


def ranked_vocabulary(path: str) -> list[tuple[str, float]]:
    """Pieces of a SentencePiece model with log-probabilities by Zipf's law over their ranks.

    Control and byte pieces are left out, and so are pieces with a space mark after their first character, since
    words are tokenized one at a time.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    ids = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    pieces = [p for p in map(model.id_to_piece, ids) if SPACE not in p[1:]]
    total = math.log(sum(1 / rank for rank in range(1, len(pieces) + 1)))
    return [(piece, -math.log(rank) - total) for rank, piece in enumerate(pieces, 1)]


class PieceCounter:
    """Counts the pieces of the best segmentation of a word; unknown characters count one for each UTF-8 byte.

    Scores add up from left to right in double precision, and of equally good ways to reach a position the one whose
    last piece is longest wins. A run of unknown characters is one token, then spelled in bytes.
    """

    def __init__(self, vocabulary: list[tuple[str, float]]):
        import ahocorasick

        self.matches = ahocorasick.Automaton()
        for piece, score in vocabulary:
            self.matches.add_word(piece, (len(piece), score))
        self.matches.make_automaton()
        self.unknown = min((score for _, score in vocabulary), default=0.0) - UNKNOWN_PENALTY

    def count(self, word: str) -> int:
        ends: list[list[tuple[int, float]]] = [[] for _ in range(len(word))]
        if len(self.matches):
            for last, match in self.matches.iter(word):
                ends[last].append(match)
        best, pieces = [0.0], [0]
        for last, found in enumerate(ends):
            top, count, single = -math.inf, 0, False
            for length, score in sorted(found, reverse=True):  # longest first; later ones must be better
                start = last + 1 - length
                single = single or length == 1
                if (reached := score + best[start]) > top:
                    top, count = reached, pieces[start] + 1
            if not single and (reached := self.unknown + best[last]) > top:
                top, count = reached, pieces[last] + len(word[last].encode("utf-8", "surrogatepass"))
            best.append(top)
            pieces.append(count)
        return pieces[-1]


def count_tokens(docs: DataFrame, vocabulary: list[tuple[str, float]]) -> DataFrame:
    """The number of tokens of every whole text: columns ``doc_id`` and ``n_tokens``.

    Spaces become ``▁``, a text that starts without one gets one, and each ``▁`` starts a word, which is tokenized by
    itself. A null or empty text has no tokens. Repeated rows are counted each. Other columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter, known = PieceCounter(shared.value), {}
        for batch in batches:
            totals = []
            for value in batch.column(1):
                text = (value.as_py() or "").replace(" ", SPACE)
                first, *rest = text.split(SPACE)
                words = [first, *rest] if first else rest
                for word in {w for w in words if w not in known}:
                    known[word] = counter.count(SPACE + word)
                totals.append(sum([known[w] for w in words]))
                if len(known) > REMEMBERED_WORDS:
                    known = {}
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(totals, pa.int64())], names=["doc_id", "n_tokens"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(count, "doc_id long, n_tokens long")


def document_token_counts(spark, root: str) -> DataFrame:
    """Token counts of all documents under the vocabulary in ``$TOKENIZER_DIR``."""
    vocabulary = ranked_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))
    return count_tokens(spark.read.parquet(f"{root}/documents.parquet"), vocabulary)
