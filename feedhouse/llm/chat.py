"""Chat formatting whose output can be read back exactly.

A turn is written as ``### role: text``, a line break and ``</turn>``. Where a text would be read back differently,
because it holds one of these marks, the marks inside it get a backslash more, and reading takes one away.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

START, END = "### ", "\n</turn>\n"
# A run of "#" is one mark, so that a heading such as "####" needs a single backslash.
MARK_IN_TEXT = re.compile(r"\\*(?:#{3,}|</turn>)")
BARE_MARK = re.compile(r"(?<![\\#])#{3,}|(?<!\\)</turn>")
ESCAPED_MARK = re.compile(r"\\(\\*(?:#{3,}|</turn>))")
IN_ROLE = re.compile(r"[\\:]")
TURN = re.compile(r"### ((?:[^\\:]|\\.)*): (.*?)\n</turn>\n", re.DOTALL)
LEARNED_ROLE = "assistant"


def render(role: str, text: str) -> str:
    return f"{START}{role}: {text}{END}"


def parse(formatted: str) -> list[tuple[str, str]]:
    """Read formatted turns: the role and text of each.

    Anything that is not a whole turn, or a bare mark inside a text, raises ``ValueError``.
    """
    turns, at = [], 0
    while at < len(formatted):
        turn = TURN.match(formatted, at)
        if not turn or BARE_MARK.search(turn[2]):
            raise ValueError(f"no turn at character {at}")
        turns.append((re.sub(r"\\(.)", r"\1", turn[1], flags=re.DOTALL), ESCAPED_MARK.sub(r"\1", turn[2])))
        at = turn.end()
    return turns


def reads_as(formatted: str, role: str, text: str) -> bool:
    try:
        return parse(formatted) == [(role, text)]
    except ValueError:
        return False


def format_turn(role: str, text: str) -> tuple[str, int, int]:
    """One turn as formatted text, and where its text starts and ends there."""
    head = IN_ROLE.sub(r"\\\g<0>", role)
    body = text
    while not reads_as(formatted := render(head, body), role, text):
        body = MARK_IN_TEXT.sub(r"\\\g<0>", body)
    start = len(START) + len(head) + 2
    return formatted, start, start + len(body)


def format_conversations(conversations: DataFrame) -> DataFrame:
    """Format every turn: ``conv_id``, ``turn``, ``formatted``, ``loss_start`` and ``loss_end``.

    A conversation's text is its ``formatted`` values joined in order of ``turn``, so no conversation has to fit in
    memory. The loss span holds the characters of a turn to learn from: an assistant's text; it is null for other
    roles. Null roles and texts count as empty. Repeated turns stay. Other columns are not read.
    """
    def turns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [format_turn(role or "", text or "") for role, text in zip(*(batch.column(i).to_pylist() for i in (2, 3)), strict=True)]
            learned = [role == LEARNED_ROLE for role in batch.column(2).to_pylist()]
            spans = [pa.array([row[i] if use else None for row, use in zip(rows, learned, strict=True)], pa.int64()) for i in (1, 2)]
            columns = [batch.column(0), batch.column(1), pa.array([row[0] for row in rows], pa.string()), *spans]
            yield pa.RecordBatch.from_arrays(columns, names=["conv_id", "turn", "formatted", "loss_start", "loss_end"])

    wanted = conversations.selectExpr("cast(conv_id as long) conv_id", "cast(turn as long) turn", "role", "text")
    return wanted.mapInArrow(turns, "conv_id long, turn long, formatted string, loss_start long, loss_end long")


class Digest:
    """Running totals over the formatted turns of one conversation."""

    def __init__(self) -> None:
        self.turns = self.loss_chars = self.chars = 0
        self.all_text, self.loss_text = hashlib.sha256(), hashlib.sha256()

    def add(self, formatted: str, start: int | None, end: int | None) -> None:
        for role, text in parse(formatted):
            self.turns += 1
            self.all_text.update(f"{role}\n{text}\n".encode())
        if start is not None:
            learned = ESCAPED_MARK.sub(r"\1", formatted[start:end])
            self.loss_chars += len(learned)
            self.loss_text.update(learned.encode())
        self.chars += len(formatted)


def read_back(formatted: DataFrame) -> DataFrame:
    """Parse formatted turns and digest each conversation, to compare it with its source.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (role and text of each turn, each followed by a line break),
    ``loss_chars``, ``loss_sha256`` (the text under the loss spans) and ``formatted_chars``. Turns stream through in
    order, so a task holds one turn at a time. Equal turn numbers follow the order of the formatted text; rows with a
    null ``conv_id`` are one conversation.
    """
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]

    def row(key: int | None, d: Digest) -> tuple:
        return key, d.turns, d.all_text.hexdigest(), d.loss_chars, d.loss_text.hexdigest(), d.chars

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest = None, None
        for batch in batches:
            done = []
            for key, *turn in zip(*(batch.column(name).to_pylist() for name in ("conv_id", "formatted", "loss_start", "loss_end")), strict=True):
                if digest is None or key != current:
                    if digest is not None:
                        done.append(row(current, digest))
                    current, digest = key, Digest()
                digest.add(*turn)
            yield to_batch(done)
        if digest is not None:
            yield to_batch([row(current, digest)])

    def to_batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)], names=names)

    ordered = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "formatted")
    return ordered.mapInArrow(digests, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
