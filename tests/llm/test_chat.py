"""Tests for chat formatting. All conversations are synthetic."""

import random

import pytest
from pyspark.sql.functions import col, lit

from coldshelf.llm import chat
from coldshelf.llm.queries import conversation_digests
from coldshelf.session import create_literal_df
from tests.support import row_multiset

TEXT_TURNS_SCHEMA = "conv_id long, turn int, role string, text string"
CONTROL_MARKERS = ("<|", "<s>", "</s>", "[INST]", "[/INST]")


def _create_typed_turns_df(spark, *turns):
    return create_literal_df(
        spark,
        turns,
        f"conv_id long, turn int, role string, parts array<{chat.PART_SCHEMA}>",
    )


def _plain(spark, turns):
    return create_literal_df(spark, turns, TEXT_TURNS_SCHEMA).withColumn(
        "parts", chat.text_parts("text")
    )


def _parse_formatted(formatted_df):
    loss_text_col = chat.extract_loss_text(col("text"), col("loss_spans"))
    rows = formatted_df.select(
        "conv_id", chat.parse_turns("text"), loss_text_col
    ).collect()
    return {
        conv_id: (list(map(tuple, turns)), loss_text)
        for conv_id, turns, loss_text in rows
    }


def test_attachments_become_ordered_placeholders_with_uris_and_token_counts(spark):
    question = [
        {"type": "text", "text": "📦?"},
        {"type": "image", "uri": "box.png", "width": 57, "height": 28},
        {"type": "audio", "uri": "ask.wav", "seconds": 1.5},
    ]
    answer = [
        {"text": "See"},
        {"type": "document", "uri": "a.pdf", "pages": 2},
        {"type": "video"},
        {"text": "!"},
    ]
    row = chat.format_conversations(
        _create_typed_turns_df(
            spark, (1, 1, "assistant", answer), (1, 0, "user", question)
        )
    ).first()
    assert row.text == (
        "<|turn|>user<|body|>📦?<|image|><|audio|><|end|>"
        "<|turn|>assistant<|body|>See<|document|><|document|>!<|end|>"
    )
    assert [
        (row.text[attachment.start : attachment.end], attachment.uri, attachment.tokens)
        for attachment in row.attachments
    ] == [
        ("<|image|>", "box.png", 3),
        ("<|audio|>", "ask.wav", 38),
        ("<|document|>", "a.pdf", 1024),
        ("<|document|>", None, 1),
    ]
    assert row.attachment_tokens == 1066
    assert [row.text[start:end] for start, end in row.loss_spans] == ["See", "!"]


def test_control_markers_in_text_and_roles_are_escaped_reversibly(spark):
    rng = random.Random(11)
    fragments = [*CONTROL_MARKERS, "<|end|>", "<|turn|>", "<|body|>", *"<|>[␛␛\\$\n📦a"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(8))) for _ in range(900)]
    conversations = dict(enumerate(zip(texts[::3], texts[1::3], texts[2::3])))
    turns = [
        turn
        for conv_id, (role, question, answer) in conversations.items()
        for turn in ((conv_id, 0, role, question), (conv_id, 1, "assistant", answer))
    ]
    formatted_df = chat.format_conversations(_plain(spark, turns))
    assert _parse_formatted(formatted_df) == {
        conv_id: ([(role, question), ("assistant", answer)], answer)
        for conv_id, (role, question, answer) in conversations.items()
    }
    assert {
        tuple(map(row.text.count, CONTROL_MARKERS)) for row in formatted_df.collect()
    } == {(6, 0, 0, 0, 0)}


def test_escapes_control_markers_split_across_parts(spark):
    parts = [{"text": text} for text in ("<", "|end|> [IN", "S", "T]")]
    formatted_df = chat.format_conversations(
        _create_typed_turns_df(spark, (1, 0, "assistant", parts))
    )
    assert tuple(map(formatted_df.first().text.count, CONTROL_MARKERS)) == (
        3,
        0,
        0,
        0,
        0,
    )
    assert _parse_formatted(formatted_df) == {
        1: ([("assistant", "<|end|> [INST]")], "<|end|> [INST]")
    }


def test_handles_nulls_ties_duplicates_long_text_and_conflicting_columns(spark):
    long_text = "é" * 500_000
    turns = [
        (None, 0, None, None),
        (1, 5, "assistant", "b"),
        (1, None, "user", ""),
        (2, 0, "assistant", long_text),
    ]
    turns += [(1, 5, "assistant", "a")] * 2
    conflicting_df = _plain(spark, turns).withColumns(
        dict.fromkeys(["key", "segment", "fragments"], lit("x"))
    )
    assert _parse_formatted(chat.format_conversations(conflicting_df)) == {
        None: ([("", "")], ""),
        1: (
            [("user", ""), ("assistant", "a"), ("assistant", "a"), ("assistant", "b")],
            "aab",
        ),
        2: ([("assistant", long_text)], long_text),
    }


def test_treats_null_parts_as_empty(spark):
    formatted_df = chat.format_conversations(
        _create_typed_turns_df(spark, (1, 0, "user", None), (1, 1, "assistant", [None]))
    )
    assert _parse_formatted(formatted_df) == {
        1: ([("user", ""), ("assistant", "")], "")
    }


def test_segments_skewed_conversation_without_data_loss(spark, large):
    turns = [
        (max(n - 900, 0), n, ("user", "assistant")[n % 2], f"text {n}")
        for n in range(1000)
    ]
    segments_df = chat.format_conversations(
        _plain(spark, turns), segment_chars=500
    ).filter("conv_id = 0")
    texts = [row.text for row in segments_df.orderBy("segment").collect()]
    assert max(map(len, texts)) < 550
    assert (
        "".join(texts)
        == chat.format_conversations(_plain(spark, turns))
        .filter("conv_id = 0")
        .first()
        .text
    )

    turns_df = create_literal_df(spark, turns, TEXT_TURNS_SCHEMA)
    assert row_multiset(
        conversation_digests(turns_df, segment_chars=500)
    ) == row_multiset(conversation_digests(turns_df))


def test_empty_input_returns_no_rows(spark):
    assert (
        conversation_digests(create_literal_df(spark, [], TEXT_TURNS_SCHEMA)).collect()
        == []
    )


def test_template_rejects_unescapable_control_marker():
    with pytest.raises(ValueError, match="two characters"):
        chat.ChatTemplate(reserved=("#",))
