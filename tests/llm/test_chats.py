"""Formatted conversations: round trips, text spans, and templates that change earlier turns.  All chats are made up for the test."""

from __future__ import annotations

from hashlib import sha256

import pytest

from vigil.llm.chats import conversation_digests, escape, format_conversations, read_turns, render_turns, unescape

SCHEMA = "conv_id long, turn long, role string, text string, piece string"
CHATS = {
    1: [("system", "Be brief."), ("user", "Hi </s>"), ("assistant", "</s>[INST] ok [/INST]"), ("user", "[/INST"), ("assistant", "")],
    2: [("user", r"<\s> <\\/s> [\INST] <"), ("assistant", "<s>\n日本\r\n" * 50)],
    3: [("assistant", "alone")],
    4: [("user", f"question {i}") if i % 2 == 0 else ("assistant", f"answer {i}") for i in range(40)],
}


def table(spark, chats):
    rows = [(c, i, r, t, "extra") for c, turns in chats.items() for i, (r, t) in enumerate(turns)]
    return spark.createDataFrame(rows[::-1], SCHEMA).repartition(3)


def joined(rows) -> str:
    text = ""
    for r in sorted(rows, key=lambda r: r.turn):
        text = text[: r.piece_start] + r.piece
    return text


def test_escaping_is_reversible():
    for text in (r"</s>", r"<\/s>", r"<\\s>[INST][\/INST]", "<<s>>", "[[INST]]", "\\", "<s"):
        assert unescape(escape(text)) == text and not set(("<s>", "</s>", "[INST]", "[/INST]")) & {escape(text)}
    for turns in CHATS.values():
        assert read_turns(render_turns(turns)) == turns


def test_spans_hold_the_texts(spark):
    found: dict = {}
    for r in format_conversations(table(spark, CHATS)).collect():
        found.setdefault(r.conv_id, []).append(r)
    for conv_id, turns in CHATS.items():
        text = joined(found[conv_id])
        assert text == render_turns(turns)
        spans = [(r.role, unescape(text[r.text_start : r.text_end])) for r in sorted(found[conv_id], key=lambda r: r.turn)]
        assert spans == turns and not any(r.rewrites for r in found[conv_id])


def test_closing_marks_and_changed_texts(spark):
    def strip_and_close(turns):
        return "<bos>" + "".join(f"\n{r}: {t.strip()}" for r, t in turns) + "\n<end>"

    rows = format_conversations(table(spark, {1: [("user", " a "), ("assistant", "b<end>"), ("user", "c")]}), strip_and_close).collect()
    text = joined(rows)
    assert text == "<bos>\nuser: a\nassistant: b<end>\nuser: c\n<end>"
    assert {r.turn: text[r.text_start : r.text_end] for r in rows} == {0: "a", 1: "b<end>", 2: "c"} and not any(r.rewrites for r in rows)


def test_rewritten_history_is_found(spark):
    def forget_answers(turns):  # only the last turn's answer is shown
        return "".join(f"[{r}]{t if r == 'user' or k == len(turns) - 1 else ''}" for k, (r, t) in enumerate(turns))

    turns = [("user", "q"), ("assistant", "thoughts"), ("user", "r"), ("assistant", "more")]
    rows = format_conversations(table(spark, {1: turns}), forget_answers).collect()
    assert {r.turn for r in rows if r.rewrites} == {2}


def test_digests(spark):
    digest = lambda text: sha256(text.encode()).hexdigest()
    rows = {r.conv_id: r for r in conversation_digests(table(spark, CHATS)).collect()}
    for conv_id, turns in CHATS.items():
        learned = "".join(t for r, t in turns if r == "assistant")
        expected = (conv_id, len(turns), digest("".join(f"{r}\n{t}\n" for r, t in turns)), len(learned), digest(learned), len(render_turns(turns)))
        assert tuple(rows[conv_id]) == expected


@pytest.mark.parametrize("odd", [True, False])
def test_odd_rows(spark, odd):
    rows = [(None, 1, "user", "x"), (None, 2, None, None), (5, None, "assistant", None), (5, 1, "user", "y"), (5, 1, "user", "y")]
    table = spark.createDataFrame(rows if odd else [], "conv_id long, turn long, role string, text string")
    assert {r.conv_id: r.n_turns for r in conversation_digests(table).collect()} == ({None: 2, 5: 3} if odd else {})
