"""Tests for rendering conversations from each speaker's perspective. All turns are synthetic."""

import pyarrow.parquet as pq
import pytest

from pedalcast.llm.chat import ChatTemplate, render_perspectives
from pedalcast.llm.queries import chat_perspectives
from tests.compare import collect_sorted
from tests.llm.corpus import assert_native_plan, create_df, with_colliding_columns

TURN_SCHEMA = {
    "conv_id": "bigint",
    "turn": "bigint",
    "role": "string",
    "text": "string",
}
BRACKET_TEMPLATE = ChatTemplate("[", "]", "?")


def extract_span_texts(text: str, spans: list) -> list[str]:
    return [text[start:end] for start, end in spans]


def test_renders_each_speaker_as_assistant_once(spark):
    rows = [
        (1, 3, "Ana Luz", "Bye \N{BICYCLE}"),
        (1, 0, "system", "Be brief."),
        (1, 1, "Ana Luz", "Hi"),
        (1, 2, "Bo", "Hey"),
        (1, 4, "Cy", "Oh"),
    ]
    samples_df = render_perspectives(
        with_colliding_columns(create_df(spark, rows, TURN_SCHEMA))
    )
    assert_native_plan(samples_df)
    ana, bo, cy = samples_df.orderBy("perspective").collect()
    assert bo.text == (
        "<|im_start|>system\nBe brief.<|im_end|>\n"
        "<|im_start|>user name=Ana_Luz\nHi<|im_end|>\n"
        "<|im_start|>assistant\nHey<|im_end|>\n"
        "<|im_start|>user name=Ana_Luz\nBye \N{BICYCLE}<|im_end|>\n"
        "<|im_start|>user name=Cy\nOh<|im_end|>\n"
    )
    assert extract_span_texts(ana.text, ana.loss_spans) == [
        "Hi<|im_end|>",
        "Bye \N{BICYCLE}<|im_end|>",
    ]
    assert extract_span_texts(cy.text, cy.loss_spans) == ["Oh<|im_end|>"]
    assert ana.messages[:3] == [
        ("system", None, "Be brief.", False),
        ("assistant", None, "Hi", True),
        ("user", "Bo", "Hey", False),
    ]


def test_handles_nulls_duplicates_and_delimiters_in_turns(spark):
    rows = [
        (None, None, "a", "last"),
        *[(None, 1, "a", "said ] once")] * 2,
        (None, 1, None, "tied"),
        (None, 2, "a", None),
        (2, 0, "system", "nobody answers"),
        (2, 1, None, None),
    ]
    samples_df = render_perspectives(
        create_df(spark, rows, TURN_SCHEMA), template=BRACKET_TEMPLATE
    )
    [(conv_id, text, spans)] = collect_sorted(
        samples_df, "conv_id", "text", "loss_spans"
    )
    assert conv_id is None
    assert (
        text
        == "[user\ntied]\n[assistant\nsaid ? once]\n[assistant\n]\n[assistant\nlast]\n"
    )
    assert extract_span_texts(text, spans) == ["said ? once]", "]", "last]"]


@pytest.mark.parametrize("salted", [False, True])
def test_splits_long_conversation_without_losing_turns(spark, request, salted):
    if salted:
        request.getfixturevalue("no_broadcast")
    texts = [f"turn {i}" for i in range(95)] + ["x" * 100_000, "after"]
    rows = [(None, turn, "abc"[turn % 3], text) for turn, text in enumerate(texts)]
    turns_df = create_df(spark, [*rows, *rows[:9], (1, 0, "a", "short")], TURN_SCHEMA)
    samples = render_perspectives(
        turns_df, "role", BRACKET_TEMPLATE, part_chars=1000, part_turns=10
    ).collect()
    loss_texts = [
        span_text
        for row in samples
        for span_text in extract_span_texts(row.text, row.loss_spans)
    ]
    assert sorted(loss_texts) == sorted(f"{text}]" for text in [*texts, "short"])
    parts = {row.part: row.messages for row in samples if row.conv_id is None}
    assert [
        message.content for part in sorted(parts) for message in parts[part]
    ] == texts
    assert [len(parts[part]) for part in sorted(parts)] == [10] * 9 + [6, 1]


def test_empty_input_returns_no_rows(spark):
    assert render_perspectives(create_df(spark, [], TURN_SCHEMA)).isEmpty()


def test_job_loss_spans_cover_each_non_system_turn_once(spark, small_data):
    turns = (
        pq.read_table(small_data / "conversations.parquet").sort_by("turn").to_pylist()
    )
    expected = {}
    for turn in turns:
        if turn["role"] != "system":
            speaker_texts = expected.setdefault((turn["conv_id"], turn["role"]), [])
            speaker_texts.append(turn["text"] + "<|im_end|>")
    samples = chat_perspectives(spark, small_data).collect()
    assert {
        (r.conv_id, r.perspective): extract_span_texts(r.text, r.loss_spans)
        for r in samples
    } == expected
