"""Repairing the structure of conversations with the fewest edits, turn by turn.

A sound conversation is an optional system turn, then user and assistant turns in pairs. Dynamic programming finds the
cheapest edits. It runs over each conversation twice, as two streams of sorted turns: from the last turn back, each turn
gets one byte that says what is best there in each of four states; from the first turn on, the edits follow those bytes.
A task carries only the state of one conversation from batch to batch. Turns and their bytes wait between the streams in
Spark's own sort, which spills to disk, so a conversation may be longer than memory.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\v\f\r"
DELETE, INSERT, KEEP, REROLE = EDITS = "DIKR"
COSTS = {DELETE: 4, INSERT: 3, KEEP: 0, REROLE: 3}
#: Added for a truncated turn that stays.
TRUNCATED_COST = 3
#: States: at the start, after a system turn, after a user turn, after an assistant turn. Which role comes next, and the
#: state that it leads to.
NEXT_ROLE = ("user", "user", "assistant", "user")
NEXT_STATE = (2, 2, 3, 2)
#: What is still to be paid after the last turn, and the state that each role's initial leads to where it may stand.
END_COSTS = (0, 6, 3, 0)
INITIALS = "sua"
KEPT_STATE = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
SOUND_PAIRS = {"su", "ua", "au"}


@lru_cache(maxsize=None)
def best_edits(after: tuple[int, ...], initial: str, fault: str | None) -> tuple[int, tuple[int, ...]]:
    """The best first edit at one turn in each state, two bits each, and the costs from there on.

    ``after`` holds the costs after the turn. Of equally cheap edits, the first in ``EDITS`` is best. Costs are given
    relative to the least, so only a few different ones occur.
    """
    stays = fault not in ("blank", "duplicate")
    more = TRUNCATED_COST if fault == "truncated" else 0
    options = []
    for state in range(4):
        found = {DELETE: COSTS[DELETE] + after[state]}
        if stays:
            found[REROLE] = COSTS[REROLE] + more + after[NEXT_STATE[state]]
            if initial in KEPT_STATE[state]:
                found[KEEP] = more + after[KEPT_STATE[state][initial]]
        options.append(found)
    costs = [min(found.values()) for found in options]
    for _ in range(3):  # a sound conversation never needs more than two turns inserted in a row
        for state, found in enumerate(options):
            found[INSERT] = COSTS[INSERT] + costs[NEXT_STATE[state]]
            costs[state] = min(found.values())
    choices = 0
    for state, found in enumerate(options):
        choices |= EDITS.index(min(found, key=lambda edit: (found[edit], edit))) << 2 * state
    return choices, tuple(cost - min(costs) for cost in costs)


def with_faults(turns: DataFrame) -> DataFrame:
    """Turns dealt out by conversation, each with the first fault that applies.

    ``blank``: nothing but ASCII white space. ``duplicate``: role and text occurred earlier in the conversation.
    ``truncated``: the last other character is none of ``.!?``. ``times`` numbers the turns with equal role and text.
    """
    cleaned = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    last = F.right(F.rtrim("text", F.lit(WHITE_SPACE)), F.lit(1))
    same = Window.partitionBy("conv_id", "role", "_digest").orderBy(F.col("turn").asc_nulls_first())
    numbered = cleaned.repartition("conv_id").withColumns({"_digest": F.sha2("text", 256), "_last": last}).withColumn("times", F.row_number().over(same))
    fault = F.when(F.col("_last") == "", "blank").when(F.col("times") > 1, "duplicate").when(~F.col("_last").isin(*".!?"), "truncated")
    return numbered.select("conv_id", "turn", "role", "text", "times", fault.alias("fault"))


def repair_turns(turns: DataFrame) -> DataFrame:
    """The cheapest edits that make every conversation sound: one row per edit, in order of ``step`` (from 0).

    ``edit`` is K (keep), R (give it the role user or assistant), D (delete; blank and duplicate turns must go) or I
    (insert a user or assistant turn without text). Costs are ``COSTS``, and ``TRUNCATED_COST`` for a truncated turn that
    stays. Of equally cheap repairs, the one whose edits come first in ASCII order is taken. ``role`` and ``text`` are
    those of the repaired turn, ``role`` is null for deleted ones; ``turn``, ``old_role`` and ``fault``
    (:func:`with_faults`) describe the given turn and are null for inserted ones.

    Turns are taken by ``turn`` (null first), then role and text. Null roles and texts are empty. Rows with a null
    ``conv_id`` take no part, other columns are not read.
    """
    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, costs = None, END_COSTS
        for batch in batches:
            chosen = []
            initials = pc.utf8_slice_codeunits(batch.column("role"), 0, 1).to_pylist()
            for conv_id, initial, fault in zip(batch.column("conv_id").to_pylist(), initials, batch.column("fault").to_pylist(), strict=True):
                if conv_id != current:
                    current, costs = conv_id, END_COSTS
                choices, costs = best_edits(costs, initial if initial in INITIALS else "", fault)
                chosen.append(choices)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(chosen, pa.int16())], names=[*batch.schema.names, "choices"])

    names = ["conv_id", "step", "edit", "role", "text", "turn", "old_role", "fault"]

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state, step = None, 0, 0
        for batch in batches:
            rows: list[tuple] = []  # conversation, step, edit, role, and the row of the batch that the edit takes

            def insert(conv_id: int) -> None:
                nonlocal state, step
                rows.append((conv_id, step, INSERT, NEXT_ROLE[state], None))
                state, step = NEXT_STATE[state], step + 1

            for at, (conv_id, role, choices) in enumerate(zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "choices")), strict=True)):
                if conv_id != current:
                    while current is not None and END_COSTS[state]:
                        insert(current)
                    current, state, step = conv_id, 0, 0
                while (edit := EDITS[choices >> 2 * state & 3]) == INSERT:
                    insert(conv_id)
                if edit == DELETE:
                    role = None
                elif edit == REROLE:
                    role, state = NEXT_ROLE[state], NEXT_STATE[state]
                else:
                    state = KEPT_STATE[state][role[0]]
                rows.append((conv_id, step, edit, role, at))
                step += 1
            yield to_batch(rows, batch)
        if current is not None and END_COSTS[state]:
            rows = []
            while END_COSTS[state]:
                insert(current)
            yield to_batch(rows, batch)

    def to_batch(rows: list[tuple], batch: pa.RecordBatch) -> pa.RecordBatch:
        conv_id, step, edit, role, at = (pa.array([r[i] for r in rows], kind) for i, kind in enumerate((pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64())))
        text, *given = (batch.column(c).take(at) for c in ("text", "turn", "role", "fault"))
        return pa.RecordBatch.from_arrays([conv_id, step, edit, role, pc.fill_null(text, ""), *given], names=names)

    order = ["conv_id", "turn", "role", "text", "times"]
    back = with_faults(turns).sortWithinPartitions("conv_id", F.col("turn").desc_nulls_last(), *(F.desc(c) for c in order[2:]))
    chosen = back.mapInArrow(choose, "conv_id long, turn long, role string, text string, times int, fault string, choices short")
    forward = chosen.sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), *order[2:])
    return forward.mapInArrow(apply, "conv_id long, step long, edit string, role string, text string, turn long, old_role string, fault string")


class Summary:
    """Running totals over the edits of one conversation."""

    def __init__(self) -> None:
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        self.illegal = self.cost = self.turns = 0
        self.first_turn = self.last_turn = self.initial = None
        self.audit: list[str] = []
        self.repaired, self.any_left = hashlib.sha256(), False

    def add(self, edit: str, role: str | None, text: str, turn: int | None, old_role: str | None, fault: str | None) -> None:
        self.audit.append(edit)
        self.cost += COSTS[edit]
        if edit != INSERT:
            if fault:
                self.faults[fault] += 1
                self.cost += TRUNCATED_COST * (fault == "truncated" and edit != DELETE)
            self.illegal += self.initial is not None and self.initial + old_role[:1] not in SOUND_PAIRS
            self.initial = old_role[:1]
            if turn is not None and turn != self.last_turn:
                self.first_turn = turn if self.first_turn is None else self.first_turn
                self.last_turn, self.turns = turn, self.turns + 1
        if edit != DELETE:
            self.repaired.update(("\n" if self.any_left else "").encode() + f"{role}:{text}".encode("utf-8", "surrogatepass"))
            self.any_left = True

    def row(self, conv_id: int) -> tuple:
        gaps = self.last_turn - self.first_turn + 1 - self.turns if self.turns else 0
        return conv_id, gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.audit), self.repaired.hexdigest()


def summarise_repairs(edits: DataFrame, conversations: DataFrame) -> DataFrame:
    """What was wrong with each conversation in ``conversations`` (``conv_id``), and how it was repaired.

    ``edits`` is the result of :func:`repair_turns`. Returns ``conv_id``, ``gaps`` (numbers missing between the first and
    the last turn), ``blank``, ``duplicate``, ``truncated``, ``illegal`` (neighbouring turns whose roles cannot follow
    each other), ``cost``, ``audit`` (the edits in order) and ``repaired_sha256`` (of ``role:text`` of the repaired turns,
    joined by line breaks). A conversation without turns has zeros and empty texts.
    """
    names = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]
    kinds = [*[pa.int64()] * 7, pa.string(), pa.string()]

    def to_batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)], names=names)

    def summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, summary = None, None
        for batch in batches:
            done = []
            for conv_id, *edit in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "edit", "role", "text", "turn", "old_role", "fault")), strict=True):
                if conv_id != current:
                    if summary:
                        done.append(summary.row(current))
                    current, summary = conv_id, Summary()
                summary.add(*edit)
            yield to_batch(done)
        if summary:
            yield to_batch([summary.row(current)])

    schema = ", ".join(f"{name} {'long' if kind == pa.int64() else 'string'}" for name, kind in zip(names, kinds, strict=True))
    found = edits.repartition("conv_id").sortWithinPartitions("conv_id", "step").mapInArrow(summaries, schema)
    ids = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long")).distinct()
    empty = {**dict.fromkeys(names[1:7], 0), "audit": "", "repaired_sha256": hashlib.sha256().hexdigest()}
    return ids.join(found, "conv_id", "left").fillna(empty)
