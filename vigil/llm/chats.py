"""Formats conversations for training and finds out which characters to learn from.

A template is any function from turns to text; nothing is known of its marks.
It renders each turn's prefix of the conversation, and comparing consecutive
outputs shows what the turn adds.  Two renderings with different stand-ins for
the text show where the text itself lies.  If an output doesn't begin with the
one before it, the template changes what it wrote earlier.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Turn = tuple[str, str]  # role and text

_MARK = re.compile(r"([<\[])(\\*/?(?:s>|INST\]))")
_ESCAPED = re.compile(r"([<\[])\\(\\*/?(?:s>|INST\]))")
_TURN = re.compile(r"<s>\[INST\] (.*?) \[/INST\] (.*?)</s>", re.DOTALL)
_STAND_INS = "\ue000\ue001"  # private-use characters
_PORTION = 1 << 20  # characters of text in an output batch


def escape(text: str) -> str:
    """The text with a backslash inside everything that looks like a control string of :func:`render_turns`."""
    return _MARK.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    """Undoes :func:`escape`."""
    return _ESCAPED.sub(r"\1\2", text)


def render_turns(turns: list[Turn]) -> str:
    """The default template: every turn names its role between instruction marks and ends with ``</s>``."""
    return "".join(f"<s>[INST] {escape(role)} [/INST] {escape(text)}</s>" for role, text in turns)


def read_turns(formatted: str) -> list[Turn]:
    """The turns that :func:`render_turns` wrote."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(formatted)]


_TYPES = {"long": pa.int64(), "string": pa.string(), "boolean": pa.bool_()}


def _batch(rows: list[tuple], ddl: str) -> pa.RecordBatch:
    fields = [f.split() for f in ddl.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, _TYPES[t]) for c, (_, t) in zip(zip(*rows), fields)], [n for n, _ in fields])


def _shared(a: str, b: str) -> int:
    """Number of characters with which both strings begin."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if a[low:middle] == b[low:middle] else (low, middle - 1)
    return low


class Renderer:
    """Renders one conversation turn by turn, looking back at ``context`` turns."""

    def __init__(self, render: Callable[[list[Turn]], str], context: int):
        self.render, self.context = render, context
        self.turns, self.output, self.length, self.closing = [], "", 0, 0

    def add(self, role: str, text: str) -> tuple[str, int, int | None, int | None, bool]:
        """What the turn writes, where that and the text itself stand, and whether it changes earlier turns."""
        after = self.render([*self.turns, (role, text)])
        kept = _shared(self.output, after)
        taken_back = len(self.output) - kept
        one, other = (self.render([*self.turns, (role, c)]) for c in _STAND_INS)
        start = _shared(one, other)
        end = len(after) - (len(one) - start - 1)
        found = start < len(one) and start <= end and after.startswith(one[:start]) and after.endswith(one[start + 1 :])
        rewrites = bool(self.turns) and taken_back > self.closing
        at = self.length - taken_back
        self.length, self.closing, self.output = at + len(after) - kept, len(after) - end if found else 0, after
        self.turns.append((role, text))
        if len(self.turns) > self.context:
            self.turns = self.turns[-self.context :]
            self.output = self.render(self.turns)
        return after[kept:], at, at + start - kept if found else None, at + end - kept if found else None, rewrites


_FORMATTED = (
    "conv_id long, turn long, role string, piece string, piece_start long, text_start long, text_end long, learned boolean, rewrites boolean"
)


def format_conversations(
    conversations: DataFrame, render: Callable[[list[Turn]], str] = render_turns, learned: tuple[str, ...] = ("assistant",), context: int = 2
) -> DataFrame:
    """One row per turn with the ``piece`` of text that it adds to its formatted conversation.

    Turns are taken by ``turn``, then role and text; a null role or text counts
    as empty, and turns with a null conv_id form one conversation.  A
    conversation's text is its pieces in order, each written from character
    ``piece_start`` on.  The turn's own text fills ``text_start`` to
    ``text_end`` (null if the template doesn't show it unchanged in place) and
    is ``learned`` for the given roles.  ``rewrites`` marks a turn at which the
    template changed earlier turns, whose places are then no longer valid.

    A template may depend on the ``context`` turns before a turn.  The turns of
    a conversation pass one task in order, as a stream: memory doesn't grow
    with their number.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, renderer, rows, size = object(), None, [], 0
        for batch in batches:
            for conv_id, turn, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                if conv_id != current:
                    current, renderer = conv_id, Renderer(render, context)
                piece, at, start, end, rewrites = renderer.add(role or "", text or "")
                rows.append((conv_id, turn, role, piece, at, start, end, role in learned, rewrites))
                size += len(piece)
                if size > _PORTION:
                    yield _batch(rows, _FORMATTED)
                    rows, size = [], 0
        if rows:
            yield _batch(rows, _FORMATTED)

    turns = conversations.selectExpr("cast(conv_id as long) as conv_id", "cast(turn as long) as turn", "role", "text")
    return turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", F.xxhash64("text")).mapInArrow(run, _FORMATTED)


_DIGESTS = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    current, state, done = object(), None, []

    def close() -> None:
        if state:
            done.append((current, state[0], state[1].hexdigest(), state[2], state[3].hexdigest(), state[4]))

    for batch in batches:
        columns = (batch.column(c).to_pylist() for c in ("conv_id", "piece", "piece_start", "text_start", "text_end", "learned"))
        for conv_id, piece, at, start, end, learned in zip(*columns):
            if conv_id != current:
                close()
                current, state = conv_id, [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
            for role, text in read_turns(piece):
                state[0] += 1
                state[1].update(f"{role}\n{text}\n".encode())
            if learned:
                text = unescape(piece[start - at : end - at])
                state[2] += len(text)
                state[3].update(text.encode())
            state[4] = at + len(piece)
        if done:
            yield _batch(done, _DIGESTS)
            done = []
    close()
    if done:
        yield _batch(done, _DIGESTS)


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Per conversation, read back from its formatted text: digests of all turns and of the text to learn from."""
    return format_conversations(conversations).mapInArrow(_digests, _DIGESTS)  # rows stay in their order between the two
