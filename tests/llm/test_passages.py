"""Repeated passages and near-duplicates against brute-force versions; all texts are made up for the tests."""

import random

import pytest

from feedhouse.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from feedhouse.llm.repeats import remove_repeats
from feedhouse.llm.run_index import RunIndex

SCHEMA = "doc_id long, text string, kept string, component string"


def longest_elsewhere(texts):
    places = [(t, i) for t, text in enumerate(texts) for i in range(len(text) + 1)]
    for t, i in places:
        best = 0
        for u, j in places:
            n = 0
            while (t, i) != (u, j) and i + n < len(texts[t]) and j + n < len(texts[u]) and texts[t][i + n] == texts[u][j + n]:
                n += 1
            best = max(best, n)
        yield best


def test_matching_statistics_equal_direct_comparison():
    rng = random.Random(1)
    for _ in range(60):
        texts = [bytes(rng.choices(b"ab\0", k=rng.randint(0, 14))) for _ in range(rng.randint(1, 5))]
        assert RunIndex.build(texts).matching_statistics().tolist() == list(longest_elsewhere(texts))


def test_repeats_in_long_texts_are_found_across_windows(spark, monkeypatch):
    from feedhouse.llm import repeats

    monkeypatch.setattr(repeats, "ANCHORED_BYTES", 1000)
    rng = random.Random(21)
    letters = "".join(rng.choices("abcdefgh ", k=30_000))
    shared = letters[4_321:9_876]
    other = "".join(rng.choices("ijklmnop ", k=5_000)) + shared + "".join(rng.choices("ijklmnop ", k=5_000))
    rows = [(1, letters, "clash", "clash"), (2, other, "clash", "clash")]
    found = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string, spans string, text_key string")).collect()
    assert {r["doc_id"]: [tuple(x) for x in r["removed"]] for r in found} == {1: [(4_321, 9_876)], 2: [(5_000, 5_000 + len(shared))]}
    assert {(r["spans"], r["text_key"]) for r in found} == {("clash", "clash")}


def test_the_pipeline_keeps_the_characters_of_a_cut_text(spark):
    from corpus_pipeline import cut_repeated_passages

    rng = random.Random(22)
    # The last byte of both letters before the passage is equal, so the cut halves them.
    passage = "".join(rng.choices("abcdefgh ", k=300))
    rows = [(i, f"kept \ufffd {i}{letter}{passage}", "aa", "s", 9) for i, letter in enumerate("éũ")]
    cut = cut_repeated_passages(spark, spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long"), "")
    assert {r["text"] for r in cut.collect()} == {"kept \ufffd 0", "kept \ufffd 1"}


def test_repeats_are_cut_as_by_direct_search(spark):
    rng = random.Random(2)

    def words(n):
        return " ".join("".join(rng.choices("abcdeé", k=rng.randint(1, 9))) for _ in range(n))

    passage, line = words(60), words(12)
    texts = [words(50) + passage + words(40), passage[:150] + words(9), passage[20:] + words(5), line * 9, "x" * 260, None, "", words(80), passage,
             words(30) + passage[:90] + "!" + passage[90:], "\0" * 201]
    rows = [(i, text, "clash", "clash") for i, text in enumerate([*texts, texts[7]])]
    found = {r["doc_id"]: bytes(r["kept"]) for r in remove_repeats(spark.createDataFrame(rows, SCHEMA), length=100).collect()}
    data = [(text or "").encode() for _, text, *_ in rows]
    seen = [d[i : i + 100] for d in data for i in range(len(d) - 99)]
    repeated = {s for s in seen if seen.count(s) > 1}
    for i, d in enumerate(data):
        gone = {j + k for j in range(len(d) - 99) if d[j : j + 100] in repeated for k in range(100)}
        assert found[i] == bytes(b for j, b in enumerate(d) if j not in gone), i


@pytest.mark.parametrize("words", [2, 5])
def test_groups_equal_all_pairs(spark, words):
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(400)]
    base = rng.choices(vocabulary, k=150)
    texts = [" ".join(base), " ".join(base).upper().replace(" ", "\t"), None, "", " ", "one", "One", "one two"]
    for changes in range(1, 9):
        copy = list(base)
        for _ in range(changes):
            copy[rng.randrange(150)] = "changed" + str(rng.random())
        texts.append(" ".join(copy))
    texts += [" ".join(rng.choices(vocabulary, k=100)) for _ in range(10)]
    rows = [(i, text, "clash", "clash") for i, text in enumerate(texts)]
    sets = []
    for text in texts:
        w = (text or "").lower().split()
        sets.append({tuple(w[i : i + words]) for i in range(max(1, len(w) - words + 1))} if w else set())
    low = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    low[i] = min(low[i], low[j])
    docs = spark.createDataFrame(rows, SCHEMA)
    groups = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicate_groups(docs, words).collect()}
    assert groups == {i: (len(s), low[i]) for i, s in enumerate(sets)}
    if words == 5:
        kept = drop_near_duplicates(docs.union(docs), words)
        assert kept.columns == docs.columns
        assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(low))


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert remove_repeats(empty).count() == near_duplicate_groups(empty).count() == drop_near_duplicates(empty).count() == 0
