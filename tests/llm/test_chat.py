"""Tests for chat formatting. All turns and templates defined here are synthetic."""

import json
from hashlib import sha256

from hypothesis import given, settings
from hypothesis import strategies as st

from fraudloom.llm.chat import (
    audit_formatted,
    format_conversations,
    render_incrementally,
)
from fraudloom.llm.chat_template import (
    CONTROL_STRINGS,
    Turn,
    escape,
    parse,
    render,
    unescape,
)
from fraudloom.llm.corpus import read_table
from tests.llm.made_up import LONG_TEXT, query_corpus, with_conflicting_columns
from tests.support.rows import to_multiset, make_df

TURN_SCHEMA = "conv_id long, turn long, role string, text string"
FRAGMENTS = [*CONTROL_STRINGS, "[", "<", "\\", "INST]", "/s>", "a", "b", "\n", "😀"]
TEXTS = st.lists(st.sampled_from(FRAGMENTS), max_size=6).map("".join)
TURNS = st.builds(Turn, st.sampled_from(["system", "user", "assistant"]) | TEXTS, TEXTS)
DIALOGUE = [
    Turn("user", "Why?"),
    Turn("assistant", "(hm) Because."),
    Turn("user", 'Say "no".'),
    Turn("assistant", "(well) No."),
]


def compute_expected_audit(rows: list[tuple]) -> list[tuple]:
    expected = []
    for conv_id in {row[0] for row in rows}:
        conv_rows = [
            (n is None, n or 0, r or "", t or "") for c, n, r, t in rows if c == conv_id
        ]
        turns = [turn[2:] for turn in sorted(conv_rows)]
        full_text = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        digests = [sha256(text.encode()).hexdigest() for text in (full_text, loss_text)]
        expected.append((conv_id, len(turns), digests[0], len(loss_text), digests[1]))
    return expected


def extract_span_texts(template, turns: list[Turn]) -> tuple[list[str], bool]:
    text, spans, rewrites_history = render_incrementally(template, turns)
    return [text[span.text_start : span.text_end] for span in spans], rewrites_history


@settings(max_examples=500)
@given(turns=st.lists(TURNS, min_size=1, max_size=5))
def test_text_cannot_inject_turns_or_shift_loss_mask(turns):
    text, spans, rewrites_history = render_incrementally(render, turns)
    assert parse(text) == turns and not rewrites_history
    assert "".join(text[span.start : span.end] for span in spans) == text
    assert [unescape(text[s.text_start : s.text_end]) for s in spans] == [
        t.text for t in turns
    ]
    assert not any(
        control in escape(turn.text) for control in CONTROL_STRINGS for turn in turns
    )


def test_detects_rewrite_and_finds_spans_when_template_strips_earlier_reasoning():
    def render_without_earlier_reasoning(turns):
        texts = [turn.text.rpartition(") ")[2] for turn in turns[:-1]] + [
            turns[-1].text
        ]
        return "".join(f"<{turn.role}>{text}\n" for turn, text in zip(turns, texts))

    assert extract_span_texts(render_without_earlier_reasoning, DIALOGUE) == (
        ["Why?", "Because.", 'Say "no".', "(well) No."],
        True,
    )


def test_detects_rewrite_and_finds_spans_with_closing_delimiter_and_custom_escaping():
    texts, rewrites_history = extract_span_texts(json.dumps, DIALOGUE)
    assert rewrites_history and texts == [
        "Why?",
        "(hm) Because.",
        r"Say \"no\".",
        "(well) No.",
    ]


def test_turn_omitted_by_template_has_empty_span():
    def render_assistant_only(turns):
        return "".join(f"{turn.text}|" for turn in turns if turn.role == "assistant")

    assert extract_span_texts(render_assistant_only, DIALOGUE) == (
        ["", "(hm) Because.", "", "(well) No."],
        False,
    )


def test_sample_conversations_round_trip(spark, corpus):
    audit = audit_formatted(
        format_conversations(read_table(spark, corpus, "conversations"))
    )
    rows = query_corpus(corpus, "FROM conversations").fetchall()
    assert to_multiset(row[:5] for row in audit.collect()) == to_multiset(
        compute_expected_audit(rows)
    )


def test_handles_edge_cases_and_splits_long_conversations(spark):
    rows = [
        (1, None, "user", "last"),
        (1, 5, "assistant", None),
        (1, 5, None, "tie"),
        *[(1, -2, "assistant", "</s>twice")] * 2,
        (2, 0, "assistant", LONG_TEXT),
        (None, 0, "tool", ""),
        *[
            (3, n // 3 or None, ("user", "assistant")[n % 2], f"turn {n}")
            for n in range(5000)
        ],
    ]
    formatted = format_conversations(
        with_conflicting_columns(make_df(spark, rows, TURN_SCHEMA))
    )
    assert to_multiset(
        row[:5] for row in audit_formatted(formatted).collect()
    ) == to_multiset(compute_expected_audit(rows))
    parts = formatted.filter("conv_id = 3").selectExpr("part", "size(spans)")
    assert to_multiset(parts) == to_multiset(
        [*[(part, 128) for part in range(39)], (39, 8)]
    )


def test_empty_input_returns_empty_output(spark):
    assert audit_formatted(
        format_conversations(make_df(spark, [], TURN_SCHEMA))
    ).isEmpty()
