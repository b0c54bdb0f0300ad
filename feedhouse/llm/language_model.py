"""Language-model scores of documents: a log-bilinear model over every word that the training texts hold often enough.

The model predicts the next word from the two words before it, in steps: a group of clusters, a cluster of that group,
and the word among those of its cluster. Clusters hold words of similar frequency, and their number grows with the
vocabulary, so each probability is normalised exactly over few terms. Words too rare to learn share one entry of the
vocabulary, and each is then weighted by its own count in the whole corpus.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedhouse.llm.buffers import written
from feedhouse.llm.language import in_fold

#: Words that occur as often as this in the training texts are in the model. Rarer ones are looked up with a join.
LEAST_COUNT = 10
DIMENSIONS = 24
#: The first entries of the vocabulary: the end of a text, and all rarer words.
END, OTHER = 0, 1
#: Tokens in a training step, noise for each token, and the size of a step.
STEP_TOKENS, NOISE, LEARNING_RATE = 8192, 2, 0.15
#: Tokens that one task follows. The corpus alone decides how many tasks train, never the machines at hand.
PART_TOKENS = 1 << 22
#: Each round trains on its own part of the documents, starting from the average of the round before. Larger corpora take
#: more rounds, so that not all of their growth goes into averages; each round reads the texts once.
LEAST_ROUNDS, MOST_ROUNDS = 2, 8
#: Tokens that are handled at a time, and rows of the model's tables that are averaged together.
BLOCK_TOKENS, BLOCK_ROWS = 16 * STEP_TOKENS, 1024
#: Terms that stay in a processor's cache.
CACHED_TERMS = 1 << 16


def words_of(text: str | None) -> list[bytes]:
    """Words of a text between ASCII white space, with A-Z in lower case."""
    return (text or "").encode("utf-8", "surrogatepass").lower().split()


def count_words(docs: DataFrame) -> DataFrame:
    """How often each word occurs in whole texts: ``word`` (binary) and ``c``."""
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch.column(0):
                counts.update(words_of(text.as_py()))
                if len(counts) > 500_000:
                    yield to_batch(counts)
                    counts.clear()
        yield to_batch(counts)

    def to_batch(counts: Counter[bytes]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())], names=["word", "c"])

    return docs.select("text").mapInArrow(partial, "word binary, c long").groupBy("word").agg(F.sum("c").alias("c"))


class Unigrams(NamedTuple):
    """Corpus totals and the words of the model, most frequent first."""

    tokens: int
    distinct: int
    ends: int
    words: list[bytes]
    counts: np.ndarray

    def log10(self, count: np.ndarray | int) -> np.ndarray:
        """Log-probability of tokens that occur ``count`` times; the probabilities of all words and an unseen one add up to 1."""
        return np.log10((np.asarray(count) + 0.5) / (self.tokens + 0.5 * (self.distinct + 1)))

    def index(self) -> dict[bytes, int]:
        """Each word's place in the vocabulary."""
        return {word: i for i, word in enumerate(self.words, 2)}


def gather_unigrams(counts: DataFrame, documents: int) -> Unigrams:
    """Totals over a written table of word counts, and all words that occur at least ``LEAST_COUNT`` times."""
    total = counts.agg(F.count("*").alias("n"), F.coalesce(F.sum("c"), F.lit(0)).alias("tokens")).first()
    common = counts.where(F.col("c") >= LEAST_COUNT).toPandas().sort_values(["c", "word"], ascending=[False, True])
    return Unigrams(total["tokens"] + documents, total["n"] + (documents > 0), documents, [bytes(w) for w in common["word"]], common["c"].to_numpy(np.int64))


class Tree(NamedTuple):
    """Rows for the words of the vocabulary, then clusters of words, then groups of clusters.

    ``parent`` of a group is the root, numbered after all rows. The children of ``i`` are the rows ``low[i]`` to
    ``high[i]``, and ``share`` is a row's part of its parent's tokens.
    """

    parent: np.ndarray
    low: np.ndarray
    high: np.ndarray
    share: np.ndarray

    @classmethod
    def over(cls, unigrams: Unigrams, clusters: int | None = None) -> Tree:
        """Cut the vocabulary where the roots of shares add up evenly, which keeps clusters of frequent words small."""
        rare = unigrams.tokens - unigrams.ends - unigrams.counts.sum()
        share = np.array([unigrams.ends, rare, *unigrams.counts], float) + 0.5
        share, first = share / share.sum(), 0
        parents, bounds, shares = [], [np.zeros((len(share), 2), np.int64)], []
        for wanted in (clusters or 2 * np.sqrt(share).sum(), None):
            roots = np.cumsum(np.sqrt(share))
            part = np.floor((roots - np.sqrt(share) / 2) / roots[-1] * max(1, round(wanted or roots[-1])))
            starts = np.flatnonzero(np.diff(part, prepend=-1))
            sizes, total = np.diff(starts, append=len(share)), np.add.reduceat(share, starts)
            parents.append(first + len(share) + np.repeat(np.arange(len(starts)), sizes))
            shares.append(share / np.repeat(total, sizes))
            bounds.append(first + np.stack([starts, starts + sizes], axis=1))
            first, share = first + len(share), total
        top = first + len(share)
        low, high = np.concatenate([*bounds, [[first, top]]]).T
        return cls(np.concatenate([*parents, np.full(len(share), top)]), low, high, np.concatenate([*shares, share]))

    def siblings(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """A stable order of rows of one level by parent, and each parent found with its first place and count."""
        parent = self.parent[rows]
        order = stable_order(parent - parent.min())
        found = parent[order]
        first = np.flatnonzero(np.diff(found, prepend=-1))
        return order, found[first], first, np.diff(first, append=len(rows))


class LogBilinear(NamedTuple):
    """Vectors of the word two back, one back and next, with a bias for each next row of the tree."""

    second: np.ndarray
    first: np.ndarray
    target: np.ndarray
    bias: np.ndarray

    @classmethod
    def start(cls, tree: Tree, dimensions: int = DIMENSIONS) -> LogBilinear:
        rng = np.random.default_rng(5)
        tables = [0.1 * rng.standard_normal((len(tree.share), dimensions), np.float32) for _ in range(3)]
        return cls(*tables, np.log(tree.share).astype(np.float32)[:, None])

    def packed(self) -> LogBilinear:
        """The model with its vectors in half precision, as it is sent and kept between rounds."""
        return LogBilinear(*(x.astype(np.float16) for x in self[:3]), self.bias)

    def unpacked(self) -> LogBilinear:
        """A copy to train or score with."""
        return LogBilinear(*(x.astype(np.float32) for x in self))

    def log_probability(self, tree: Tree, u: np.ndarray, v: np.ndarray, w: np.ndarray) -> np.ndarray:
        """Natural log-probability of each word ``w`` after ``u`` and ``v``; over all words it adds up to 1."""
        result, rows = np.zeros(len(w), np.float32), w
        context = self.second.take(u, axis=0) + self.first.take(v, axis=0)
        while len(rows) and rows[0] < len(tree.parent):
            order, parents, first, count = tree.siblings(rows)
            ordered, chosen, found = context.take(order, axis=0), rows[order], np.zeros(len(w), np.float32)
            for low, high, at, n in zip(tree.low[parents], tree.high[parents], first, count, strict=True):
                if high - low > 1:
                    self.add_log_softmax(found[at : at + n], ordered[at : at + n], low, high, chosen[at : at + n] - low)
            result[order] += found
            rows = tree.parent[rows]
        return result

    def add_log_softmax(self, result: np.ndarray, context: np.ndarray, low: int, high: int, chosen: np.ndarray) -> None:
        """Add the log-probability of each chosen row among rows ``low`` to ``high``."""
        target, bias = self.target[low:high].T, self.bias[low:high, 0]
        step = max(1, CACHED_TERMS // (high - low))
        for at in range(0, len(context), step):
            scores = context[at : at + step] @ target
            scores += bias
            scores -= scores.max(axis=1, keepdims=True)
            result[at : at + step] += scores[np.arange(len(scores)), chosen[at : at + step]]
            result[at : at + step] -= np.log(np.exp(scores, out=scores).sum(axis=1))


def stable_order(rows: np.ndarray) -> np.ndarray:
    """A stable argsort of row numbers in passes over 16 bits, which NumPy sorts in linear time."""
    order = np.argsort(rows.astype(np.uint16), kind="stable")
    high = rows >> 16
    while high.any():
        order = order[np.argsort(high[order].astype(np.uint16), kind="stable")]
        high = high >> 16
    return order


class NoiseContrastiveTrainer:
    """Trains a copy of a model to tell the real next row from its siblings that follow elsewhere in the same step."""

    def __init__(self, model: LogBilinear, tree: Tree):
        self.model = model.unpacked()
        self.sizes = [np.full(len(x), 0.1, np.float32) for x in model]
        self.tree, self.rng = tree, np.random.default_rng(11)
        self.log_noise = np.log(NOISE * tree.share).astype(np.float32)
        self.seen = np.zeros(len(model.bias), np.float32)

    def step(self, u: np.ndarray, v: np.ndarray, w: np.ndarray) -> None:
        """Learn from tokens in random order."""
        context = self.model.second.take(u, axis=0) + self.model.first.take(v, axis=0)
        to_context, rows = np.zeros_like(context), w
        while rows[0] < len(self.tree.parent):
            order, _, first, count = self.tree.siblings(rows)
            to_context[order] += self.learn(context.take(order, axis=0), rows[order], np.repeat(first, count), np.repeat(count, count))
            rows = self.tree.parent[rows]
        self.climb(u, (0, to_context))
        self.climb(v, (1, to_context))

    def learn(self, context: np.ndarray, rows: np.ndarray, first: np.ndarray, count: np.ndarray) -> np.ndarray:
        """Learn one level from rows ordered by parent, and return the gradient of their contexts."""
        true, offset = self.model.target.take(rows, axis=0), self.model.bias[rows, 0] - self.log_noise[rows]
        hit = 1 / (1 + np.exp(np.einsum("ij,ij->i", context, true) + offset))
        to_context, to_target, to_bias = hit[:, None] * true, hit[:, None] * context, hit.copy()
        place = np.arange(len(rows)) - first
        for shift in range(1, NOISE + 1):
            other, back = first + (place + shift) % count, first + (place - shift) % count
            noise = true.take(other, axis=0)
            miss = -1 / (1 + np.exp(-np.einsum("ij,ij->i", context, noise) - offset[other]))
            noise *= miss[:, None]
            to_context += noise
            to_target += np.multiply(miss[:, None], context, out=noise).take(back, axis=0)
            to_bias += miss[back]
        self.climb(rows, (2, to_target), (3, to_bias[:, None]))
        return to_context

    def climb(self, rows: np.ndarray, *gradients: tuple[int, np.ndarray]) -> None:
        """Add up the gradients of each row of the numbered tables and take an Adagrad step with one size a row."""
        order = stable_order(rows)
        ordered = rows[order]
        starts = np.flatnonzero(np.diff(ordered, prepend=-1))
        changed = ordered[starts]
        for which, values in gradients:
            gradient = np.add.reduceat(values.take(order, axis=0), starts, axis=0)
            self.sizes[which][changed] += np.einsum("ij,ij->i", gradient, gradient) / gradient.shape[1]
            gradient *= LEARNING_RATE / np.sqrt(self.sizes[which][changed])[:, None]
            self.model[which][changed] += gradient
        self.seen[changed] += np.diff(starts, append=len(rows))


def word_ids(index: dict[bytes, int], words: list[bytes]) -> np.ndarray:
    """Places of a document's words in the vocabulary, and its end."""
    ids = np.full(len(words) + 1, END)
    ids[:-1] = np.fromiter(map(index.get, words, repeat(OTHER)), np.int64, len(words))
    return ids


def word_stream(ids: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Documents' tokens with the two before each; a document starts after two ends."""
    padded = np.concatenate([np.concatenate([[END, END], x]) for x in ids])
    inside = np.ones(len(padded), bool)
    starts = np.cumsum([0, *(len(x) + 2 for x in ids[:-1])])
    inside[starts] = inside[starts + 1] = False
    at = np.flatnonzero(inside)
    return padded[at - 2], padded[at - 1], padded[at]


CHANGES = "block int, rows binary, seen binary, changes binary"


def changes_batch(block: int, rows: np.ndarray, seen: np.ndarray, changes: np.ndarray) -> pa.RecordBatch:
    columns = [rows.astype(np.uint16), seen.astype(np.float32), changes.astype(np.float16)]
    return pa.RecordBatch.from_arrays([pa.array([block], pa.int32()), *(pa.array([x.tobytes()], pa.binary()) for x in columns)],
                                      names=["block", "rows", "seen", "changes"])


def read_changes(rows: bytes, seen: bytes, changes: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    at = np.frombuffer(rows, np.uint16)
    return at, np.frombuffer(seen, np.float32), np.frombuffer(changes, np.float16).reshape(len(at), -1).astype(np.float32)


def mean_changes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The average change of each row over all tasks, weighted by how often each task has seen the row."""
    totals: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    for batch in batches:
        for block, *data in zip(*batch.columns, strict=True):
            rows, seen, changes = read_changes(*(x.as_py() for x in data))
            weight, total = totals.setdefault(block.as_py(), (np.zeros(BLOCK_ROWS), np.zeros((BLOCK_ROWS, changes.shape[1]), np.float32)))
            weight[rows] += seen
            total[rows] += seen[:, None] * changes
    for block, (weight, total) in totals.items():
        rows = np.flatnonzero(weight)
        yield changes_batch(block, rows, weight[rows], total[rows] / weight[rows, None])


def train(docs: DataFrame, unigrams: Unigrams, tree: Tree, part_tokens: int = PART_TOKENS) -> LogBilinear:
    """Train on all documents: every task follows its own share, and the tasks' changes are averaged row by row.

    Shares are dealt by a hash of ``doc_id`` and ``text`` and followed in its order, so the model depends on the
    documents only.
    """
    model = LogBilinear.start(tree).packed()
    shares = max(1, unigrams.tokens / part_tokens)
    rounds = int(np.clip(np.sqrt(shares), LEAST_ROUNDS, MOST_ROUNDS))
    dealt = docs.select("text", F.xxhash64("doc_id", "text").alias("key"))
    for number in range(rounds):
        shared = docs.sparkSession.sparkContext.broadcast((model, unigrams.words, tree))

        def fit(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            trainer = None
            for batch in batches:
                if trainer is None:
                    model, words, tree = shared.value
                    index = {word: i for i, word in enumerate(words, 2)}
                    trainer, waiting, size = NoiseContrastiveTrainer(model, tree), [], 0
                for text in batch.column(0):
                    waiting.append(word_ids(index, words_of(text.as_py())))
                    size += len(waiting[-1])
                    if size >= BLOCK_TOKENS:
                        learn(trainer, waiting)
                        waiting, size = [], 0
            if trainer is None:
                return
            if waiting:
                learn(trainer, waiting)
            for low in range(0, len(trainer.seen), BLOCK_ROWS):
                rows = np.flatnonzero(trainer.seen[low : low + BLOCK_ROWS])
                if len(rows):
                    changes = [new[low + rows] - old[low + rows] for new, old in zip(trainer.model, model, strict=True)]
                    yield changes_batch(low // BLOCK_ROWS, rows, trainer.seen[low + rows], np.concatenate(changes, axis=1))

        def learn(trainer: NoiseContrastiveTrainer, waiting: list[np.ndarray]) -> None:
            u, v, w = word_stream(waiting)
            order = trainer.rng.permutation(len(w))
            for part in np.array_split(order, -(-len(order) // STEP_TOKENS)):
                trainer.step(u[part], v[part], w[part])

        part = dealt.where(F.pmod("key", F.lit(rounds)) == number).repartition(int(np.ceil(shares / rounds)), "key")
        changes = part.sortWithinPartitions("key").select("text").mapInArrow(fit, CHANGES)
        averages = changes.repartition("block").sortWithinPartitions("block", "rows", "seen", "changes").mapInArrow(mean_changes, CHANGES)
        for row in averages.toLocalIterator():
            rows, _, values = read_changes(row["rows"], row["seen"], row["changes"])
            ends = np.cumsum([x.shape[1] for x in model])[:-1]
            for table, change in zip(model, np.split(values, ends, axis=1), strict=True):
                table[row["block"] * BLOCK_ROWS + rows.astype(np.int64)] += change
        shared.destroy()
    return model


def score_documents(docs: DataFrame, training: DataFrame, classes: int | None = None) -> DataFrame:
    """Score every whole text of ``docs`` with a model learnt from all texts of ``training``.

    Returns ``doc_id``, ``n_tokens`` (words and one end), ``n_known`` (tokens that the training texts hold),
    ``train_tokens``, ``base_score`` (log10 probability under smoothed word counts) and ``score`` (under the neural
    model). A null or empty text is scored as its end alone. Without training texts, every token counts as unseen and
    the model is uniform. Repeated rows are scored each; other columns are not read. ``classes`` is the number of word
    clusters, which changes the time taken but not which words are told apart.
    """
    counts = written(count_words(training), "word-counts")
    unigrams = gather_unigrams(counts, training.count())
    tree = Tree.over(unigrams, classes)
    shared = docs.sparkSession.sparkContext.broadcast((unigrams, tree, train(training, unigrams, tree)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unigrams, tree, packed = shared.value
        index, model = unigrams.index(), packed.unpacked()
        log_p = np.concatenate([unigrams.log10([unigrams.ends, 0]), unigrams.log10(unigrams.counts)])
        log_p[OTHER] = 0  # added from the table of counts
        #: What turns a rare word's probability into its share among rare words.
        among_rare = -np.log10(max(1 - (10 ** np.delete(log_p, OTHER)).sum(), 1e-300))
        for batch in batches:
            for at in range(0, len(batch), 256):
                yield scored_batch(batch.slice(at, 256), index, log_p, among_rare, unigrams.ends > 0, tree, model)

    def scored_batch(batch, index, log_p, among_rare, ends_known, tree, model) -> pa.RecordBatch:
        ids, rare = [], []
        for text in batch.column(1):
            words = words_of(text.as_py())
            ids.append(word_ids(index, words))
            unheld = Counter([words[i] for i in np.flatnonzero(ids[-1] == OTHER)])
            rare.append([{"word": w, "n": n} for w, n in unheld.items()])
        u, v, w = word_stream(ids)
        sizes = np.array([len(x) for x in ids])
        starts = np.cumsum(sizes) - sizes
        others = np.add.reduceat(w == OTHER, starts, dtype=np.int64)
        neural = np.add.reduceat(model.log_probability(tree, u, v, w), starts) / np.log(10)
        kinds = (pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.list_(pa.struct([("word", pa.binary()), ("n", pa.int64())])))
        values = (sizes, sizes - others - (not ends_known), np.add.reduceat(log_p[w], starts), neural + among_rare * others, rare)
        columns = [pa.array(x, kind) for x, kind in zip(values, kinds, strict=True)]
        return pa.RecordBatch.from_arrays([batch.column(0), *columns], names=["doc_id", "n_tokens", "n_known", "base_score", "score", "rare"])

    schema = "doc_id long, n_tokens long, n_known long, base_score double, score double, rare array<struct<word:binary,n:long>>"
    scored = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, schema)
    scored = written(scored.withColumn("row", F.monotonically_increasing_id()), "partial-scores")
    size = unigrams.tokens + 0.5 * (unigrams.distinct + 1)
    rare = (
        scored.select("row", F.inline("rare")).join(counts, "word", "left")
        .groupBy("row").agg(F.sum(F.when(F.col("c") > 0, F.col("n")).otherwise(0)).alias("rare_known"),
                            F.sum(F.col("n") * F.log10((F.coalesce("c", F.lit(0)) + 0.5) / size)).alias("rare_score"))
    )
    rare_score = F.coalesce("rare_score", F.lit(0.0))
    return scored.drop("rare").join(rare, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(unigrams.tokens).cast("long").alias("train_tokens"),
        (F.col("base_score") + rare_score).alias("base_score"), (F.col("score") + rare_score).alias("score"))


def document_scores(spark, root: str) -> DataFrame:
    """Score all documents with a model learnt from four fifths of them."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    held_out = in_fold(5, 1)
    scored = score_documents(docs, docs.where(~held_out))
    return scored.withColumn("held_out", held_out).select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")
