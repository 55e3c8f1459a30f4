"""Tests for chat formatting. All conversation turns are synthetic."""

import hashlib
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from counterpart.llm.chat import audit_conversations, format_conversations
from counterpart.llm.chat_template import (
    BRACKETS,
    CONTROL_STRINGS,
    ChatTemplate,
    parse_brackets,
    render_with_spans,
    unescape_controls,
)
from counterpart.runtime.workspace import create_small_df
from tests.llm.support import with_colliding_columns
from tests.support import assert_same_rows

SCHEMA = "conv_id bigint, turn bigint, role string, text string"
ADVERSARIAL_TEXT = st.lists(
    st.sampled_from([*CONTROL_STRINGS, *"\\<[/s]>\n🙂", "\ue0000\ue001"]), max_size=8
).map("".join)


def extract_span_texts(rendered):
    return [
        span and rendered["formatted"][span["text_start"] : span["text_end"]]
        for span in rendered["spans"]
    ]


@given(
    st.lists(
        st.tuples(
            st.sampled_from(["user", "assistant", "system"]) | ADVERSARIAL_TEXT,
            ADVERSARIAL_TEXT,
        ),
        min_size=1,
    )
)
def test_arbitrary_turns_round_trip_with_control_strings_escaped(turns):
    rendered = render_with_spans(BRACKETS, turns)
    assert parse_brackets(rendered["formatted"]) == turns
    assert list(map(unescape_controls, extract_span_texts(rendered))) == [
        text for _, text in turns
    ]
    assert not any(
        control in text
        for control in CONTROL_STRINGS
        for text in extract_span_texts(rendered)
    )
    boundaries = [0, *(span["end"] for span in rendered["spans"])]
    assert boundaries == [
        *(span["start"] for span in rendered["spans"]),
        len(rendered["formatted"]),
    ]


def test_finds_spans_in_custom_template_that_trims_text_and_includes_roles():
    template = ChatTemplate(
        lambda turns: "".join(
            f"{i}. {role}: {text.strip()}\n" for i, (role, text) in enumerate(turns)
        )
    )
    rendered = render_with_spans(
        template, [("user", "user"), ("assistant", " assistant: ")]
    )
    assert rendered["rewritten_at"] is None
    assert rendered["spans"] == [
        {"start": 0, "end": 14, "text_start": 9, "text_end": 13},
        {"start": 14, "end": 39, "text_start": 28, "text_end": 38},
    ]


def test_detects_history_rewrite_and_still_finds_text_spans():
    def render_truncated_history(turns):
        *history, (_, last_text) = turns[-3:]
        return "|".join(
            [*(re.sub("<think>.*</think>", "", text) for _, text in history), last_text]
        )

    turns = [
        ("user", "a"),
        ("assistant", "<think>hm</think>b"),
        ("user", "c"),
        ("assistant", "<think>so</think>d"),
    ]
    rendered = render_with_spans(ChatTemplate(render_truncated_history), turns)
    assert rendered["rewritten_at"] == 2
    assert extract_span_texts(rendered) == [{}, "b", "c", "<think>so</think>d"]


def test_edge_case_and_long_conversations_round_trip(spark, any_size):
    conversations = {
        1: [
            (None, "system", "Be brief"),
            (0, "user", None),
            (1, "assistant", "é</s>"),
            (1, "assistant", "é</s>"),
        ],
        2: [
            (0, None, ""),
            (0, "assistant", "x" * 300_000),
            (0, "tool", "a"),
            (0, "tool", "b"),
        ],
        None: [
            (turn, ("user", "assistant")[turn % 2], f"Turn {turn}")
            for turn in range(300)
        ],
    }
    rows = [
        (conv_id, *turn)
        for conv_id, turns in conversations.items()
        for turn in reversed(turns)
    ]
    turns = with_colliding_columns(
        create_small_df(spark, rows, SCHEMA), ["segment", "formatted", "filled"]
    )
    examples = format_conversations(turns, segment_turns=16, segment_bytes=100_000)
    assert max(len(row.spans) for row in examples.collect()) == 16

    expected = []
    for conv_id, conv_turns in conversations.items():
        transcript = "".join(
            f"{role or ''}\n{text or ''}\n" for _, role, text in conv_turns
        )
        assistant_text = "".join(
            text for _, role, text in conv_turns if role == "assistant"
        )
        digests = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, assistant_text)
        ]
        expected.append(
            (conv_id, len(conv_turns), digests[0], len(assistant_text), digests[1])
        )
    assert_same_rows(audit_conversations(examples).drop("formatted_chars"), expected)


def make_long_conversation(spark, n_turns):
    messages = [
        ("system", "Be brief"),
        *((("assistant", "user")[i % 2], f"Turn {i}") for i in range(1, n_turns)),
    ]
    rows = [(None, turn_index, *turn) for turn_index, turn in enumerate(messages)]
    return messages, create_small_df(spark, [*rows, (1, 0, "user", "Hi")], SCHEMA)


NUMBERED_TEMPLATE = ChatTemplate(
    lambda turns: "".join(
        f"{i} ({turns[0][1]}) {text};" for i, (_, text) in enumerate(turns)
    )
)


@pytest.mark.parametrize(
    "template", [BRACKETS, NUMBERED_TEMPLATE], ids=["brackets", "numbered"]
)
def test_concatenated_segments_match_full_rendering(spark, template):
    messages, turns = make_long_conversation(spark, 1100)
    segments = (
        format_conversations(turns, template)
        .filter("conv_id IS NULL")
        .orderBy("segment")
        .collect()
    )
    expected = render_with_spans(template, messages)
    assert [(row.segment, row.is_whole, row.rewritten_at) for row in segments] == [
        (i, False, None) for i in range(3)
    ]
    assert sum(len(row.formatted) for row in segments) == len(expected["formatted"])
    formatted, spans = "", []
    for row in segments:
        spans += [
            {name: span[name] + len(formatted) for name in expected["spans"][1]}
            for span in row.spans
            if span.loss
        ]
        formatted += row.formatted
    assert (formatted, spans) == (expected["formatted"], expected["spans"][2::2])


@pytest.mark.parametrize("remembered", [4, 9])
def test_rewrite_at_or_across_segment_boundary_is_detected_and_prevents_splitting(
    spark, remembered
):
    template = ChatTemplate(
        lambda turns: "|".join(text for _, text in turns[-remembered:])
    )
    messages, turns = make_long_conversation(spark, 12)
    examples = format_conversations(turns, template, segment_turns=4)
    expected = [
        (None, True, template.render(messages), remembered),
        (1, True, "Hi", None),
    ]
    assert_same_rows(
        examples.select("conv_id", "is_whole", "formatted", "rewritten_at"), expected
    )


def test_short_conversation_yields_one_example_and_empty_input_yields_none(spark):
    turns = create_small_df(
        spark, [(1, 1, "assistant", "Hi"), (1, 0, "user", "[INST]")], SCHEMA
    )
    [example] = format_conversations(turns).collect()
    assert (example.segment, example.formatted) == (
        0,
        "<s>[INST][\\INST][/INST][REPLY]Hi</s>",
    )
    assert list(map(tuple, example.spans)) == [
        ("user", 0, 23, 9, 16, False),
        ("assistant", 23, 36, 30, 32, True),
    ]
    assert audit_conversations(format_conversations(turns.limit(0))).collect() == []
