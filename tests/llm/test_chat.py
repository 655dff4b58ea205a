"""Tests for chat formatting. All conversations defined here are synthetic."""

import hashlib
import random
from dataclasses import replace

import pytest
from hypothesis import given
from hypothesis import strategies as st

from scorewright import InputError
from scorewright.llm import queries
from scorewright.llm.chat import audit_conversations, format_conversations
from scorewright.llm.chat_template import INSTRUCT, INVALID, START, Turn
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_rows_by_key,
    generate_random_text,
    stored,
    table,
)

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"

# Self-overlapping markers, so the end of a text could combine with a delimiter to form one.
FENCED_TEMPLATE = replace(
    INSTRUCT,
    begin="",
    turns={
        role: Turn(f"@@{role}\n", "==\n", role == "assistant", True)
        for role in INSTRUCT.turns
    },
)
TEXT_FRAGMENTS = [
    *INSTRUCT.control_strings,
    *FENCED_TEMPLATE.control_strings,
    *"&#;<[/=@\n a",
    "&#60;",
    "s>",
    "INST]",
]
ADVERSARIAL_TEXT_STRATEGY = st.lists(
    st.sampled_from(sorted(TEXT_FRAGMENTS)), max_size=8
).map("".join)


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def compute_expected_audit(turns):
    loss_text = "".join(text for role, text in turns if role == "assistant")
    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    return len(turns), sha256(transcript), len(loss_text), sha256(loss_text)


@pytest.mark.parametrize("template", [INSTRUCT, FENCED_TEMPLATE])
@given(
    st.lists(
        st.tuples(
            st.sampled_from(list(INSTRUCT.turns)) | ADVERSARIAL_TEXT_STRATEGY,
            ADVERSARIAL_TEXT_STRATEGY,
        ),
        max_size=4,
    )
)
def test_escaping_prevents_turn_injection_via_text_or_role(template, turns):
    rendered = [
        template.segments(*turn, position == 0) for position, turn in enumerate(turns)
    ]
    assert (
        list(
            template.parse(
                "".join(segment.text for turn in rendered for segment in turn)
            )
        )
        == turns
    )
    assert not any(
        marker in body.text
        for _, body, _ in rendered
        for marker in template.control_strings
    )


def test_ordinary_text_is_not_escaped():
    assert (
        INSTRUCT.escape("if a < b && c[0]: print('<p>')")
        == "if a < b && c[0]: print('<p>')"
    )


@pytest.mark.parametrize(
    "change",
    [
        {"transitions": {START: {"tool": START}}},
        {"transitions": {START: {"user": "nowhere"}}},
        {"begin": "&"},
        {"other": ("[INST]", "|", "|")},
    ],
)
def test_rejects_invalid_templates(change):
    with pytest.raises(InputError):
        replace(INSTRUCT, **change)


def test_loss_mask_covers_only_assistant_text(spark):
    rows = [
        (1, 9, "assistant", "</s>yes"),
        (1, -2, "system", "Be brief"),
        (1, 5, "user", "Well?"),
    ]
    turns = (
        format_conversations(table(spark, rows, TURNS_SCHEMA))
        .orderBy("position")
        .collect()
    )
    segments = [segment for turn in turns for segment in turn.segments]
    assert [turn.state for turn in turns] == ["instructed", "asked", "answered"]
    assert "".join(text for text, _ in segments) == (
        "<s>[SYS]Be brief[/SYS][INST]Well?[/INST][REPLY]&#60;/s>yes</s>"
    )
    assert [text for text, loss in segments if loss] == ["&#60;/s>yes"]


def test_chunked_formatting_matches_unchunked_for_long_conversation(spark):
    roles = ["user", "assistant"] * 200
    roles[333] = "system"
    rows = [
        (1, 3 * position - 50, role, str(position))
        for position, role in enumerate(roles)
    ]
    random.Random(1).shuffle(rows)
    formatted_dfs = [
        format_conversations(table(spark, rows, TURNS_SCHEMA), part_turns=n)
        for n in (7, 10_000)
    ]
    chunked, unchunked = (df.orderBy("position").collect() for df in formatted_dfs)
    assert chunked == unchunked
    assert [row.position for row in chunked if row.is_last] == [399]
    (audit,) = audit_conversations(formatted_dfs[0].repartition(5)).collect()
    assert audit[1:5] == compute_expected_audit(
        [(role, str(position)) for position, role in enumerate(roles)]
    )
    assert [row.position for row in chunked if row.state == INVALID] == list(
        range(333, 400)
    )


def test_formats_edge_case_rows_and_flags_invalid_conversations(spark):
    texts = [*EDGE_CASE_TEXTS, generate_random_text(100_000, 1)]
    rows = [
        (1, position, ["user", "assistant"][position % 2], text)
        for position, text in enumerate(texts)
    ]
    rows += [(2, None, "assistant", "last"), (2, 0, None, "who"), (2, 1, "tool", "42")]
    rows += [(3, 0, "user", "again")] * 2 + [(None, 0, "user", "lost")]
    actual = collect_rows_by_key(
        audit_conversations(format_conversations(table(spark, rows, TURNS_SCHEMA))),
        "conv_id",
    )
    assert actual[1][1:5] == compute_expected_audit(
        [(role, text or "") for _, _, role, text in rows[: len(texts)]]
    )
    assert actual[2][1:5] == compute_expected_audit(
        [("", "who"), ("tool", "42"), ("assistant", "last")]
    )
    assert actual[3][1:5] == compute_expected_audit([("user", "again")] * 2)
    flags = {conv_id: (row.in_order, row.complete) for conv_id, row in actual.items()}
    assert flags == {
        1: (True, True),
        2: (False, False),
        3: (False, False),
        None: (True, False),
    }


def test_empty_input_returns_no_rows(spark):
    assert (
        audit_conversations(
            format_conversations(table(spark, [], TURNS_SCHEMA))
        ).count()
        == 0
    )


def test_all_dataset_conversations_round_trip(spark, data_dir):
    expected = {}
    for row in sorted(stored(data_dir, "conversations"), key=lambda row: row["turn"]):
        expected.setdefault(row["conv_id"], []).append((row["role"], row["text"]))
    formatted_df = format_conversations(queries.table(spark, data_dir, "conversations"))
    actual = collect_rows_by_key(audit_conversations(formatted_df), "conv_id")
    assert {conv_id: row[1:5] for conv_id, row in actual.items()} == {
        conv_id: compute_expected_audit(turns) for conv_id, turns in expected.items()
    }
