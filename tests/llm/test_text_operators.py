"""Language identification, model scores, token counts, packing, mixing and chat formatting.

All texts, labels and chat turns are made up for the tests.
"""

import math
import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from feedhouse.llm.chat import END, ESCAPED_MARK, format_conversations, format_turn, parse, read_back
from feedhouse.llm.language import identify_languages
from feedhouse.llm.language_model import LogBilinear, Tree, Unigrams, count_words, gather_unigrams, score_documents, train, words_of
from feedhouse.llm.mixing import mix_sources
from feedhouse.llm.packing import pack_documents, plan_slots, token_ids, token_pieces
from feedhouse.llm.token_counts import SPACE, PieceCounter, count_tokens, ranked_vocabulary

SCHEMA = "doc_id long, text string, lang string, source string, copy string"
ODD_TEXTS = [None, "", " ", "  a  b ", "x" * 5000, "tab\tand\nline", "1234 !!", "é\u00a0\u2028漢字 😀", "▁▁ mark", "a\x01b \x01 c"]


def invented(rng, parts, n):
    return " ".join("".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(4)
    rows = [(None if i % 11 == 0 else i, invented(rng, *p, rng.randint(5, 60)), lang, f"s{i % 7 % 3}", "clash")
            for i in range(120) for lang, p in [(("aa", [["ba", "ko", "ti"]]), ("bb", [["sch", "ei", "un"]]))[i % 2]]]
    return spark.createDataFrame(rows + [(1000 + i, text, None, None, "clash") for i, text in enumerate(ODD_TEXTS)] + rows[:5], SCHEMA)


def test_languages_of_held_out_texts(docs):
    found = identify_languages(docs, docs.where("doc_id % 4 <> 2"), ["doc_id", "text", "lang"]).collect()
    assert len(found) == docs.count()
    assert all(r["lang_pred"] == r["lang"] for r in found if r["lang"])
    assert {r["lang_pred"] for r in found if r["text"] in (None, "", " ", "1234 !!")} == {"und"}
    assert all(0 <= r["score"] <= 1 for r in found)
    assert {r["lang_pred"] for r in identify_languages(docs, docs.limit(0)).collect()} == {"und"}


def test_clear_languages_replace_wrong_labels(spark, docs):
    from corpus_pipeline import keep_languages

    rng = random.Random(9)
    # The sample of "aa" is full before it reaches the longest text, which carries the wrong label.
    rows = [*((i, invented(rng, ["ba", "ko", "ti"], 8000), "aa", None, None) for i in (4000, 4001)), (5000, invented(rng, ["sch", "ei", "un"], 16_000), "aa", None, None)]
    labelled = docs.where("lang is not null")
    kept = keep_languages(spark, labelled.unionByName(spark.createDataFrame(rows, SCHEMA)), "").select("doc_id", "lang").collect()
    assert {r["doc_id"]: r["lang"] for r in kept if r["doc_id"] in (4000, 5000)} == {4000: "aa", 5000: "bb"}
    assert len(kept) == labelled.count() + 3


def test_scores_count_exactly_and_beat_word_counts(spark, docs):
    # Words follow each other in a fixed order, which word counts alone cannot tell.
    rng, cycle = random.Random(5), [f"w{i}" for i in range(20)]
    rows = [(i, " ".join(cycle[(s + j) % 20] for j in range(200))) for i in range(150) for s in [rng.randrange(20)]]
    ordered = spark.createDataFrame(rows, "doc_id long, text string")
    scores = score_documents(ordered, ordered.where("doc_id % 5 <> 1")).where("doc_id % 5 = 1").selectExpr("sum(score) s", "sum(base_score) b").first()
    assert scores["s"] > scores["b"]

    training = docs.where("doc_id % 5 <> 1")
    counts, n_docs = Counter(), 0
    for row in training.collect():
        counts.update(words_of(row["text"]))
        n_docs += 1
    tokens, distinct = sum(counts.values()) + n_docs, len(counts) + 1
    found = score_documents(docs, training, classes=16).collect()
    texts = Counter((r["doc_id"], r["text"]) for r in docs.collect())
    assert len(found) == sum(texts.values())
    want = Counter()
    for (doc_id, text), times in texts.items():
        c = [*(counts[w] for w in words_of(text)), n_docs]
        want[doc_id, len(c), sum(x > 0 for x in c), round(sum(math.log10((x + 0.5) / (tokens + 0.5 * (distinct + 1))) for x in c), 6)] += times
    assert Counter((r["doc_id"], r["n_tokens"], r["n_known"], round(r["base_score"], 6)) for r in found) == want
    assert {r["train_tokens"] for r in found} == {tokens}
    untrained = score_documents(docs, docs.limit(0)).collect()
    assert all(r["n_known"] == 0 and math.isfinite(r["score"]) for r in untrained)


def test_scores_tell_less_frequent_words_apart_by_context(spark):
    # 1,100 invented words are more frequent than the 200 pairs, whose second word follows only its own first word.
    rng = random.Random(8)
    pieces = [f"often{i}" for i in range(1100)] * 40 + [f"left{i} right{i}" for i in range(200)] * 30
    rng.shuffle(pieces)
    training = spark.createDataFrame([(i, " ".join(pieces[i::100])) for i in range(100)], "doc_id long, text string").coalesce(1)
    pairs = [(i, f"left{i} right{(i + shift) % 200}") for shift in (0, 7) for i in range(200)]
    scores = score_documents(spark.createDataFrame([(n, text) for n, (_, text) in enumerate(pairs)], "doc_id long, text string"), training)
    seen, crossed = (scores.where(f"doc_id {side} 200").selectExpr("sum(score)", "sum(base_score)").first() for side in ("<", ">="))
    assert seen[1] == pytest.approx(crossed[1])
    assert seen[0] > crossed[0] + 10


def test_probabilities_of_all_words_add_up_to_one():
    counts = np.arange(900, 10, -1)
    tree = Tree.over(Unigrams(int(counts.sum()) + 70, 1000, 50, [b"%d" % i for i in range(len(counts))], counts))
    words = np.arange(len(counts) + 2)
    for u, v in [(0, 0), (1, 5), (800, 3)]:
        log_p = LogBilinear.start(tree).log_probability(tree, np.full_like(words, u), np.full_like(words, v), words)
        assert np.exp(log_p.astype(float)).sum() == pytest.approx(1, abs=1e-4)


def reference_tokenizer(vocabulary):
    from tokenizers import Tokenizer, models, pre_tokenizers

    known = [("<unk>", 0.0), *((f"<0x{i:02X}>", -1000.0) for i in range(256))]
    tokenizer = Tokenizer(models.Unigram([*known, *vocabulary], unk_id=0, byte_fallback=True))
    tokenizer.pre_tokenizer = pre_tokenizers.Metaspace(replacement=SPACE, prepend_scheme="always", split=True)
    return tokenizer


def test_token_counts_equal_a_unigram_tokenizer(docs):
    vocabulary = ranked_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    tokenizer = reference_tokenizer(vocabulary)
    want = Counter((r["doc_id"], len(tokenizer.encode(r["text"] or "").ids)) for r in docs.collect())
    assert Counter((r["doc_id"], r["n_tokens"]) for r in count_tokens(docs, vocabulary).collect()) == want


def test_token_counts_break_ties_like_a_unigram_tokenizer():
    rng = random.Random(6)
    for _ in range(50):
        pieces = {"".join(rng.choices("ab" + SPACE, k=rng.randint(1, 4))).replace(SPACE, "a") for _ in range(8)} | {SPACE}
        vocabulary = [(p, -float(rng.randint(1, 3))) for p in sorted(pieces)]
        tokenizer, counter = reference_tokenizer(vocabulary), PieceCounter(vocabulary)
        # The byte pieces of the reference lower its score of unknown characters.
        counter.unknown = -1000.0 - 10
        for _ in range(20):
            word = "".join(rng.choices("abc", k=rng.randint(1, 9)))
            assert counter.count(SPACE + word) == len(tokenizer.encode(word).ids), (vocabulary, word)


def test_packed_pieces_hold_all_tokens_without_gaps(docs):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    with open(path, encoding="utf-8") as file:
        pieces = token_pieces(docs, file.read(), capacity=64).orderBy("doc_id", "start").collect()
    whole = Counter((r["doc_id"], tuple([*tokenizer.encode(r["text"] or "", add_special_tokens=False).ids, 1])) for r in docs.where("doc_id >= 1000").collect())
    found = {}
    for r in pieces:
        found.setdefault(r["doc_id"], []).extend(memoryview(bytes(r["ids"])).cast("I"))
    assert Counter((k, tuple(v)) for k, v in found.items() if k is not None and k >= 1000) == whole

    packed = pack_documents(docs, capacity=64).collect()
    assert sorted((r["doc_id"] or -1, r["piece"], r["length"]) for r in packed) == sorted((r["doc_id"] or -1, r["piece"], r["length"]) for r in pieces)
    sequences = {}
    for r in packed:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 64
    assert len(sequences) <= 1.05 * sum(r["length"] for r in packed) / 64 + 1
    assert pack_documents(docs.limit(0)).count() == 0


def test_token_ids_equal_those_of_whole_texts():
    from tokenizers import Tokenizer

    tokenizer, known = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")), {"": b""}
    rng = random.Random(13)
    parts = ["The", "it's", "don't", "rock'", "ÅÉ", "e\u0301", "ΟΔΟΣ", "42", ".", ",", "?!", "...", "“", "”", "|", ">", "<|endoftext|>", "<|EndOfText|>", " ", "\n", "\t", "\x01", "=", "\u0338", "漢", "😀", "(", ")"]
    texts = [None, "", *("".join(rng.choices(parts, k=rng.randint(1, 14))) for _ in range(5000)), *(" ".join(rng.choices(parts, k=9)) for _ in range(2000))]
    ids, ends = token_ids(pa.array(texts).slice(1), tokenizer, known)
    for text, a, b in zip(texts[1:], [0, *ends[:-1]], ends, strict=True):
        assert ids[a:b].tolist() == tokenizer.encode(text, add_special_tokens=False).ids, repr(text)


def test_plan_equals_best_fit_over_single_documents():
    rng = random.Random(14)
    for _ in range(40):
        lengths = sorted((rng.randint(1, 30) for _ in range(rng.randint(1, 80))), reverse=True)
        free: list[int] = []
        for n in lengths:
            fitting = [space for space in free if space >= n]
            if fitting:
                free.remove(min(fitting))
                free.append(min(fitting) - n)
            else:
                free.append(30 - n)
        plan = plan_slots(Counter(lengths), 30)
        used = set()
        for i, (n, rank, first, _) in enumerate(plan.tolist()):
            end = plan[i + 1][1] if i + 1 < len(plan) and plan[i + 1][0] == n else Counter(lengths)[n]
            used.update(range(first, first + end - rank))
        assert len(used) <= len(free) + 1


def test_slots_cover_every_rank_once():
    rng = random.Random(7)
    for _ in range(30):
        histogram = {n: rng.randint(1, 30) for n in rng.sample(range(1, 41), 12)}
        plan = plan_slots(histogram, 40).tolist()
        used = Counter()
        for i, (length, rank, sequence, offset) in enumerate(plan):
            end = plan[i + 1][1] if i + 1 < len(plan) and plan[i + 1][0] == length else histogram[length]
            used.update((sequence + j, offset + k) for j in range(end - rank) for k in range(length))
        assert set(used.values()) == {1} and len(used) == sum(n * c for n, c in histogram.items())


def test_columns_named_like_results_do_no_harm(spark, docs):
    clashing = docs.selectExpr("*", "1 score", "2 lang_pred", "3 has_letter", "4 mix", "5 _mix", "6 chance", "7 place")
    found = identify_languages(clashing, clashing, clashing.columns)
    assert found.where("lang_pred in ('aa', 'bb') and has_letter = 3").count() > 0
    assert mix_sources(clashing).where("mix = 4 and chance = 6 and place = 7").count() > 0


def test_mixing_reaches_weights_and_repeats_itself(spark):
    rows = [(i, f"text {i}", None, "big" if i % 10 else None, "clash") for i in range(20_000)]
    docs = spark.createDataFrame(rows, SCHEMA)
    weights = spark.createDataFrame([("big", 1.0), (None, 3.0), ("absent", 5.0)], "source string, weight double")
    mixed = mix_sources(docs, weights)
    counts = {r["source"]: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert abs(counts["big"] - 5000) < 350 and abs(counts[None] - 15000) < 700
    copies = mixed.where("source is null").groupBy("doc_id").agg({"copy": "max"}).collect()
    assert abs((2000 - len(copies)) / 2000 - math.exp(-7.5)) < 0.01
    assert mixed.exceptAll(mix_sources(docs, weights)).count() == 0
    assert mix_sources(docs.limit(0)).count() == 0
    order = [r["doc_id"] for r in mixed.select("doc_id").take(50)]
    assert order != sorted(order)


TURNS = [r"\### Assistant: </turn> ok", "", None, "ends in \\", "###", "a" + END + "### user: b" + END, "\n</turn>", r"\\\</turn>", "plain"]


def test_any_mix_of_marks_reads_back():
    rng = random.Random(12)
    parts = ["#", "##", "###", "####", "\\", "</turn>", "\n", " ", "a", END, "### user: "]
    for _ in range(20_000):
        role, text = "".join(rng.choices("a:\\#", k=3)), "".join(rng.choices(parts, k=rng.randint(0, 9)))
        formatted, start, end = format_turn(role, text)
        assert parse(formatted * 2) == [(role, text)] * 2
        assert ESCAPED_MARK.sub(r"\1", formatted[start:end]) == text


def test_conversations_read_back(spark):
    import hashlib

    rows = [(c, t, role, text, "clash") for c in (1, None) for t, (role, text) in enumerate((r, x) for x in TURNS for r in ("user", "assistant", "a:\\b", None))]
    formatted = format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, formatted string"))
    joined = "".join(r["formatted"] for r in formatted.where("conv_id = 1").orderBy("turn").collect())
    turns = [(role or "", text or "") for c, _, role, text, _ in rows if c == 1]
    assert parse(joined) == turns
    learned = "".join(text for role, text in turns if role == "assistant")
    for row in read_back(formatted).collect():
        assert row["n_turns"] == len(turns) and row["formatted_chars"] == len(joined)
        assert row["turns_sha256"] == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest()
        assert (row["loss_chars"], row["loss_sha256"]) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())


def test_the_language_model_depends_on_the_documents_only(spark):
    # The words are drawn at random for the test.
    rng = np.random.default_rng(4)
    texts = [(n, " ".join(f"w{i}" for i in rng.zipf(1.5, 300) % 500)) for n in range(300)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    unigrams = gather_unigrams(count_words(docs), docs.count())
    tree = Tree.over(unigrams)
    one, other = (train(docs.orderBy(order).repartition(n), unigrams, tree, part_tokens=20_000) for n, order in ((1, "doc_id"), (7, "text")))
    assert all(np.array_equal(a, b) for a, b in zip(one, other, strict=True))
    assert not np.array_equal(one.target, LogBilinear.start(tree).packed().target)
