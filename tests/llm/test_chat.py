"""All conversations here are synthetic test data, including the role-spoofing attempts."""

import hashlib
import os

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from logrove.llm.chat import audit_chats, format_chats
from logrove.llm.chat_encoder import ChatEncoder, span_mask
from logrove.llm.chat_template import ChatTemplate
from tests.llm.support import generate_text, table, with_clashing_columns
from tests.support import records

TURN_SCHEMA = "conv_id long, turn long, role string, text string"
TEXT_FRAGMENTS = [
    "<turn>",
    "<text>",
    "</turn>",
    "<|endoftext|>",
    "turn>",
    "ok",
    "\\n",
    "  ",
    *"<\\\n é😀\x00",
]
TEXTS = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=6).map("".join)
CONVERSATIONS = st.lists(
    st.tuples(st.sampled_from(["user", "assistant"]) | TEXTS, TEXTS), max_size=5
)


@pytest.fixture(scope="module")
def encoder():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names no folder of vocabularies")
    return ChatEncoder()


@pytest.fixture(scope="module")
def other_encoder(encoder):
    """An encoder that loads the default vocabulary with the ``tokenizers`` library, which reports offsets natively."""
    return ChatEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def sha256_hex(text):
    return hashlib.sha256(text.encode()).hexdigest()


def expected_audit(turns):
    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    loss_text = "".join(text for role, text in turns if role == "assistant")
    return len(turns), sha256_hex(transcript), len(loss_text), sha256_hex(loss_text)


def collect_audits(encoder, formatted_df):
    columns = ("n_turns", "turns_sha256", "loss_chars", "loss_sha256")
    return {
        row["conv_id"]: tuple(row[name] for name in columns)
        for row in records(audit_chats(formatted_df, encoder))
    }


@settings(deadline=None)
@given(CONVERSATIONS)
def test_conversation_round_trips_and_loss_mask_covers_exactly_assistant_text(
    encoder, turns
):
    text, input_ids, mask = encoder.encode(turns)
    assert encoder.template.parse(text) == turns
    loss_text = encoder.learned_text(np.array(input_ids, int), mask)
    assert loss_text == "".join(
        content for role, content in turns if role == "assistant"
    )
    special_tokens = {
        token_id: token for token, token_id in encoder.vocabulary.special.items()
    }
    assert [
        special_tokens[token_id] for token_id in input_ids if token_id in special_tokens
    ] == [*encoder.template.markers] * len(turns)


@settings(deadline=None)
@given(CONVERSATIONS)
@example(
    [("assistant", "a" + " \n" * 5000 + "b" + " " * 4097), ("user", " " * 4097 + "c")]
)
def test_tokenizer_backends_produce_same_tokens_offsets_and_mask(
    encoder, other_encoder, turns
):
    encoded = encoder.encode(turns)
    np.testing.assert_equal(encoded, other_encoder.encode(turns))
    np.testing.assert_equal(
        encoder.vocabulary.encode(encoded[0]),
        other_encoder.vocabulary.encode(encoded[0]),
    )
    assert encoder.learned_text(*encoded[1:]) == other_encoder.learned_text(
        *encoded[1:]
    )


@pytest.mark.parametrize("character", " \nx")
def test_encodes_over_a_million_repeated_characters_without_truncation(
    encoder, character
):
    content = character * 1_200_000 + "."
    assert (
        encoder.learned_text(*encoder.encode([("assistant", content)])[1:]) == content
    )


def test_span_mask_includes_overlapping_tokens_and_excludes_adjacent_tokens():
    offsets = np.array([[0, 2], [2, 5], [5, 6], [5, 6], [6, 9], [9, 12]])
    assert span_mask(offsets, np.array([[4, 6], [9, 9]])).tolist() == [
        False,
        True,
        True,
        True,
        False,
        False,
    ]


def test_loss_mask_can_include_end_of_turn_token(encoder):
    turn_end_encoder = ChatEncoder(learn_turn_end=True)
    _, input_ids, mask = turn_end_encoder.encode(
        [("user", "Hi"), ("assistant", "Hello")]
    )
    assert turn_end_encoder.vocabulary.decode(input_ids[mask]) == "Hello</turn>"


def test_rejects_markers_that_adjacent_text_could_extend():
    with pytest.raises(ValueError, match="first character"):
        ChatTemplate(turn_start="###")


def test_handles_nulls_ties_and_duplicate_rows(spark, encoder):
    rows = [
        (1, None, "user", "last"),
        (1, 2, "assistant", "b"),
        (1, 2, "assistant", "a"),
        (1, 2, "assistant", "a"),
        (1, -5, None, None),
        (None, 0, "assistant", "</turn>\n<turn>user<text>"),
        (None, 1, "assistant", ""),
    ]
    formatted_df = format_chats(
        with_clashing_columns(table(spark, rows, TURN_SCHEMA)), encoder
    )
    assert [(row["part"], row["whole"]) for row in records(formatted_df)] == [
        (0, True)
    ] * 2
    assert collect_audits(encoder, formatted_df) == {
        1: expected_audit(
            [
                ("", ""),
                ("assistant", "a"),
                ("assistant", "a"),
                ("assistant", "b"),
                ("user", "last"),
            ]
        ),
        None: expected_audit([row[2:] for row in rows[5:]]),
    }


@pytest.mark.parametrize(
    "turn_of", [lambda i: 7 * i, lambda i: 3], ids=["rising", "tied"]
)
def test_parts_of_large_conversation_concatenate_to_full_encoding(
    spark, encoder, turn_of
):
    rows = [
        (1, turn_of(i), ("user", "assistant")[i % 2], generate_text(i, 10))
        for i in range(300)
    ]
    rows += [
        (1, turn_of(300), "assistant", generate_text(0, 20_000)),
        (2, 0, "user", "small"),
    ]
    turns = [row[2:] for row in sorted(rows[:-1])]
    formatted_df = format_chats(
        table(spark, rows[::-1], TURN_SCHEMA), encoder, part_chars=2000
    )
    parts = sorted(
        (row for row in records(formatted_df) if row["conv_id"] == 1),
        key=lambda row: row["part"],
    )
    text, input_ids, mask = encoder.encode(turns)
    assert len(parts) > 10 and not any(row["whole"] for row in parts)
    assert "".join(row["text"] for row in parts) == text
    assert [
        token for row in parts for token in zip(row["input_ids"], row["loss_mask"])
    ] == list(zip(input_ids, mask))
    assert collect_audits(encoder, formatted_df) == {
        1: expected_audit(turns),
        2: expected_audit([("user", "small")]),
    }


def test_empty_input_returns_no_rows(spark, encoder):
    assert (
        collect_audits(encoder, format_chats(table(spark, [], TURN_SCHEMA), encoder))
        == {}
    )
