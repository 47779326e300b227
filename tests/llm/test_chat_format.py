"""Test chat formatting against direct rendering and for lossless round trips. All chat turns here are synthetic."""

import hashlib
import json
import random

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PythonException

from rinkline.llm import chat_template, queries
from rinkline.llm.chat_format import format_chats, locate_turn_spans, compute_digests
from tests.llm.made_up import EDGE_CASE_TEXTS, collect_sorted, table

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
FRAGMENTS = [
    *chat_template.CONTROL_STRINGS,
    "\\",
    "[",
    "]",
    "<",
    "/s>",
    "INST]",
    "\n",
    "0",
    "1",
    "é👩",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS), max_size=6).map("".join)
CHAT = [
    ("user", "Hi"),
    ("assistant", "<think>a</think>Hey"),
    ("user", " Why? "),
    ("assistant", "<think>a</think>So"),
]


def expected_digests(conv_id: int, turns: list[tuple[str, str]]) -> tuple:
    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    loss_text = "".join(text for role, text in turns if role == "assistant")
    turns_digest, loss_digest = (
        hashlib.sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
    )
    return (
        conv_id,
        len(turns),
        turns_digest,
        len(loss_text),
        loss_digest,
        len(chat_template.render(turns)),
    )


def group_conversations(rows) -> dict[int, list[tuple[str, str]]]:
    sorted_rows = sorted(
        (conv_id, turn is None, turn or 0, role or "", text or "")
        for conv_id, turn, role, text in rows
    )
    return {
        conv_id: [row[3:] for row in sorted_rows if row[0] == conv_id]
        for conv_id, *_ in sorted_rows
    }


def extract_span_texts(text: str, spans: list[dict]) -> list[str | None]:
    return [
        text[span["text_start"] : span["text_end"]] if "text_start" in span else None
        for span in spans
    ]


@given(
    st.lists(
        st.tuples(st.sampled_from(list(chat_template.ROLE_DELIMITERS)) | TEXTS, TEXTS),
        min_size=1,
        max_size=5,
    )
)
def test_text_and_role_cannot_inject_turns(turns):
    text, spans, rewritten_at = locate_turn_spans(chat_template.render, turns)
    assert (list(chat_template.parse(text)), rewritten_at) == (turns, [])
    assert [
        chat_template.unescape(content) for content in extract_span_texts(text, spans)
    ] == [content for _, content in turns]
    assert [0, *(span["end"] for span in spans)] == [
        *(span["start"] for span in spans),
        len(text),
    ]


def test_locates_spans_when_template_transforms_text():
    def render_json_lines(turns):
        return "".join(
            json.dumps({"n": i, role: text.strip()}) + "\n"
            for i, (role, text) in enumerate(turns)
        )

    text, spans, rewritten_at = locate_turn_spans(
        render_json_lines, [("user", ' "é" '), ("assistant", ""), ("user", "1")]
    )
    assert (extract_span_texts(text, spans), rewritten_at) == (
        ['\\"\\u00e9\\"', "", "1"],
        [],
    )


def test_detects_history_rewrite_when_template_drops_earlier_reasoning():
    def render_without_earlier_reasoning(turns):
        earlier_turns = [
            (role, text.rpartition("</think>")[2]) for role, text in turns[:-1]
        ]
        return "".join(
            f"{role}: {text}\n" for role, text in [*earlier_turns, turns[-1]]
        )

    text, spans, rewritten_at = locate_turn_spans(
        render_without_earlier_reasoning, CHAT
    )
    assert (text, rewritten_at) == (render_without_earlier_reasoning(CHAT), [2])
    assert extract_span_texts(text, spans) == [
        "Hi",
        None,
        " Why? ",
        "<think>a</think>So",
    ]
    with pytest.raises(ValueError, match="earlier piece"):
        locate_turn_spans(render_without_earlier_reasoning, CHAT[2:], CHAT[:2])


def test_text_omitted_by_template_has_no_offsets():
    text, spans, _ = locate_turn_spans(
        lambda turns: "|".join(content for role, content in turns if role == "user"),
        CHAT,
    )
    assert extract_span_texts(text, spans) == ["Hi", None, " Why? ", None]


def test_edge_case_rows_round_trip_with_and_without_chunking(spark):
    rng = random.Random(1)
    roles = ["user", "assistant", "assistant", "system", "tool [TEXT]", None]
    rows = [
        (i % 7, i // 9, rng.choice(roles), rng.choice(EDGE_CASE_TEXTS + FRAGMENTS))
        for i in range(40)
    ]
    rows += [
        (8, rng.choice([None, *range(40)]), rng.choice(roles), rng.choice(FRAGMENTS))
        for _ in range(150)
    ]
    rows += [*rows[:5], (9, 0, "assistant", "</s>\\" * 200_000), (10, None, None, None)]
    conversations = group_conversations(rows)
    turns_df = table(spark, [*rows, (None, 0, "user", "stray")], TURNS_SCHEMA)
    expected = [
        expected_digests(*conversation) for conversation in conversations.items()
    ]
    assert collect_sorted(queries.chat_digests(turns_df)) == expected

    formatted_df = format_chats(turns_df, piece_turns=6)
    assert collect_sorted(compute_digests(formatted_df)) == expected
    chunks = collect_sorted(
        formatted_df.filter("conv_id = 8").selectExpr(
            "piece", "text", "size(spans)", "is_whole"
        )
    )
    assert "".join(chunk[1] for chunk in chunks) == chat_template.render(
        conversations[8]
    )
    assert [chunk[2:] for chunk in chunks] == [(6, False)] * 25


def test_loss_mask_can_include_other_roles_and_closing_delimiters(spark):
    turns_df = table(
        spark, [(1, i, *turn) for i, turn in enumerate(CHAT)], TURNS_SCHEMA
    )
    row = format_chats(turns_df, trained_roles=["user"], train_on_closing=True).first()
    assert [row.text[start:end] for start, end in row.loss] == [
        "Hi[/INST]",
        " Why? [/INST]",
    ]


def test_chunking_rejects_template_that_numbers_turns(spark):
    def render_numbered(turns):
        return "".join(f"{i}. {text}\n" for i, (_, text) in enumerate(turns))

    turns_df = table(spark, [(1, i, "user", "Hi") for i in range(9)], TURNS_SCHEMA)
    assert format_chats(turns_df, render_numbered).first().text.endswith("8. Hi\n")
    with pytest.raises(PythonException, match="looks further back"):
        format_chats(turns_df, render_numbered, piece_turns=4).collect()


def test_empty_input_returns_no_rows(spark):
    assert collect_sorted(queries.chat_digests(table(spark, [], TURNS_SCHEMA))) == []
