"""Exact copies, the prefix tree and turn repair against brute-force versions; all texts and turns are made up for the tests."""

import hashlib
import itertools
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from feedhouse.llm import exact_copies
from feedhouse.llm.exact_copies import drop_exact_copies, mark_copies
from feedhouse.llm.prefix_tree import end_lists, prefix_tree
from feedhouse.llm.turn_repair import repair_turns, summarise_repairs

EMPTY = hashlib.sha256().hexdigest()


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("first_bytes", [1, 64])
def test_copies_equal_those_of_whole_texts(spark, monkeypatch, first_bytes):
    monkeypatch.setattr(exact_copies, "FIRST_BYTES", first_bytes)
    rng = random.Random(3)
    long = "".join(rng.choices("abcd é", k=70_000))
    texts = [None, "", " ", "\t\n", "a b", "a\v\f b", "a b", "ab", long, long + "x", long[:-1], long.replace(" ", "\n\t"), "a" * 64, "a" * 65, "a" * 64 + " "]
    rows = [(i, text, "clash") for i, text in enumerate(texts + rng.choices(texts, k=60) + ["common start " * 9 + str(i % 30) for i in range(60)])]
    rng.shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string, row string").repartition(5)
    groups = defaultdict(list)
    for doc_id, text, _ in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    want = {i: (min(ids), len(ids), i == min(ids), sha(text)) for text, ids in groups.items() for i in ids}
    found = mark_copies(docs).collect()
    assert len(found) == len(rows)
    assert {r["doc_id"]: (r["keep_id"], r["group_size"], r["kept"], r["text_sha256"]) for r in found} == want
    if first_bytes == 64:
        assert sorted(r["doc_id"] for r in drop_exact_copies(docs).collect()) == sorted(min(ids) for ids in groups.values())


def test_one_copy_stays_where_ids_repeat_or_lack(spark):
    rows = [(1, "a"), (1, "a"), (1, "b"), (None, "a"), (None, "c"), (None, "c"), (2, "a")]
    found = [tuple(r)[:4] for r in mark_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()]
    assert sorted(found, key=str) == sorted([(1, 1, 4, True), (1, 1, 4, False), (None, 1, 4, False), (2, 1, 4, False), (1, 1, 1, True), (None, None, 2, True), (None, None, 2, False)], key=str)
    assert mark_copies(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    assert [tuple(r)[:4] for r in mark_copies(spark.createDataFrame([(5, None)], "doc_id long, text string")).collect()] == [(5, 5, 1, True)]


def brute_tree(conversations):
    """Nodes of the tree from whole conversations in memory: {prefix: row}."""
    prefixes = {seq[:d] for seq in conversations.values() for d in range(len(seq) + 1)}
    members = {p: [c for c, seq in conversations.items() if seq[: len(p)] == p] for p in prefixes}
    rows = {}
    for p in prefixes:
        below = [q for q in prefixes if q[: len(p)] == p]
        children = [q for q in below if len(q) == len(p) + 1]
        leaves = [q for q in below if not any(r[: len(q)] == q and len(r) > len(q) for r in below)]
        saved = sum((len(members[q]) - 1) * len(q[-1][1]) for q in below if q)
        ends = sorted(c for c in members[p] if len(conversations[c]) == len(p))
        rows[p] = (min(members[p]), len(p), min(members[p[:-1]]) if p else None, len(members[p]), len(children), len(leaves), saved, sha(",".join(map(str, ends))))
    return sorted(rows.values(), key=str)


def test_tree_equals_a_walk_over_whole_conversations(spark):
    rng = random.Random(8)
    conversations = {}
    for c in range(150):
        conversations[c * 3] = tuple((rng.choice(["user", "assistant"]), rng.choice(["", "hi", "so long", "é😀"])) for _ in range(rng.randint(0, 5)))
    conversations[1000] = tuple(("user", str(i % 7)) for i in range(3000))
    turns = [(c, None if t == 0 else t, role or None, text or None, "clash") for c, seq in conversations.items() for t, (role, text) in enumerate(seq)]
    rng.shuffle(turns)
    given = spark.createDataFrame([*turns, (None, 1, "user", "no conversation", "clash")], "conv_id long, turn long, role string, text string, node string")
    ids = spark.createDataFrame([(c,) for c in [*conversations, 3, 3]], "conv_id long")
    del conversations[1000]
    short = given.where("conv_id < 1000 or conv_id is null")
    assert sorted((tuple(r) for r in prefix_tree(short, ids.where("conv_id < 1000")).collect()), key=str) == brute_tree(conversations)
    spoken = {c: seq for c, seq in conversations.items() if seq}
    assert sorted((tuple(r) for r in prefix_tree(short).collect()), key=str) == brute_tree(spoken)
    deep = prefix_tree(given, ids).agg({"depth": "max", "n_convs": "max"}).first()
    assert sorted(deep) == [151, 3000]
    assert prefix_tree(given.limit(0)).count() == 0


def test_end_lists_hold_every_conversation_in_order(spark):
    ends = spark.range(25_000).selectExpr("cast(cast(id % 2 as string) as binary) node", "id conv_id").repartition(7)
    lists = end_lists(ends).orderBy("node", "first_id").collect()
    assert max(r["ids"].count(",") for r in lists) < 10_000
    for node in (0, 1):
        assert [int(i) for r in lists if int(r["node"]) == node for i in r["ids"].split(",")] == list(range(node, 25_000, 2))


def brute_repair(rows):
    """Every edit of short conversations tried: the cheapest, and of those the first in ASCII order."""
    seen, faults = set(), []
    for _, role, text in rows:
        body = text.strip(" \t\n\v\f\r")
        faults.append("blank" if not body else "duplicate" if (role, text) in seen else None if body[-1] in ".!?" else "truncated")
        seen.add((role, text))
    sound = re.compile("(s?(ua)+)?")
    best = None
    inserts = ["", "u", "a", "ua", "au"]
    options = []
    for (_, role, text), fault in zip(rows, faults, strict=True):
        more = 3 if fault == "truncated" else 0
        options.append([("D", 4, None)] + ([] if fault in ("blank", "duplicate") else [("K", more, (role, text)), ("R", 3 + more, ("user", text)), ("R", 3 + more, ("assistant", text))]))
    for chosen in itertools.product(*options):
        for extra in itertools.product(inserts, repeat=len(rows) + 1):
            cost = sum(c for _, c, _ in chosen) + 3 * sum(map(len, extra))
            if best and cost > best[0]:
                continue
            audit, left = "", []
            for i, add in enumerate(extra):
                audit += "I" * len(add)
                left += [({"u": "user", "a": "assistant"}[x], "") for x in add]
                if i < len(rows):
                    audit += chosen[i][0]
                    left += [chosen[i][2]] if chosen[i][2] else []
            if sound.fullmatch("".join(role[0] for role, _ in left)):
                best = min(best or (10**9,), (cost, audit, left))
    pairs = [a[1][:1] + b[1][:1] for a, b in itertools.pairwise(rows)]
    turns = {t for t, *_ in rows if t is not None}
    gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    return (gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), sum(p not in ("su", "ua", "au") for p in pairs), best[0], best[1],
            sha("\n".join(f"{role}:{text}" for role, text in best[2])))


def test_repairs_are_the_cheapest(spark):
    rng = random.Random(5)
    conversations = {}
    for c in range(300):
        turns = sorted(rng.choices([None, 1, 2, 3, 5, 9], k=rng.randint(0, 4)), key=lambda t: -1 if t is None else t)
        rows = [(t, rng.choice(["user", "assistant", "system", "tool"]), rng.choice(["Yes.", "No?", "half a", " \n", "Well! "])) for t in turns]
        conversations[c] = sorted(rows, key=lambda r: (-1 if r[0] is None else r[0], *r[1:]))
    turns = [(c, *row, "clash") for c, rows in conversations.items() for row in rows] + [(None, 1, "user", "no conversation", "clash")]
    rng.shuffle(turns)
    given = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string, fault string")
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    found = {r["conv_id"]: tuple(r)[1:] for r in summarise_repairs(repair_turns(given), ids).collect()}
    assert found == {c: brute_repair(rows) for c, rows in conversations.items()}


def test_a_very_long_conversation_is_repaired_in_batches(spark):
    n = 60_000
    turns = spark.range(n).select(F.lit(1).alias("conv_id"), "id", F.expr("if(id % 2 = 0, 'user', 'assistant')").alias("role"), F.expr("concat('turn ', id, '.')").alias("text")).withColumnRenamed("id", "turn")
    lost = turns.where("turn <> 31000")
    row = summarise_repairs(repair_turns(lost), lost).first()
    assert (row["gaps"], row["illegal"], row["cost"]) == (1, 1, 3)
    assert len(row["audit"]) == n and sorted(row["audit"])[:2] == ["I", "K"]
    empty = summarise_repairs(repair_turns(turns.limit(0)), turns).collect()
    assert [tuple(r) for r in empty] == [(1, 0, 0, 0, 0, 0, 0, "", EMPTY)]
