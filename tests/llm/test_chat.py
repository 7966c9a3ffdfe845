"""Tests for chat event replay, formatting and auditing. All conversations are synthetic."""

import hashlib
import random
from itertools import groupby

import pytest

from sheafcast.llm.chat import ChatTemplate, replay_events, format_chats
from sheafcast.llm.chat_audit import audit_chats, digest_chats
from tests.llm.corpus import with_conflicting_columns
from tests.sessions import get_executed_plan, sorted_rows, without_broadcasts

EVENTS_SCHEMA = (
    "conv_id long, turn long, seq long, kind string, role string, text string"
)


def test_replays_out_of_order_events_into_final_messages(spark):
    events = [
        (1, 0, 1, "message", "user", "helo"),
        (1, 0, 9, "edit", None, "hello"),
        (1, 1, 2, "message", "assistant", None),
        (1, 1, 3, "delta", None, "first try"),
        (1, 1, 10, "regenerate", None, None),
        (1, 1, 11, "delta", None, "ha"),
        (1, 1, 11, "delta", None, "ha"),
        (1, 1, 12, "delta", None, "ha"),
        (1, 1, None, "delta", None, "!"),
        (1, 1, 13, "typing", None, "ignored"),
        (1, 1, 14, None, None, "ignored"),
        (1, 2, 4, "message", "user", "gone"),
        (1, 2, 5, "delete", None, None),
        (1, 2, 6, "delta", None, "late"),
        (1, 3, 7, "delete", "user", None),
        (1, 3, 8, "edit", None, "restored"),
        (2, 0, 1, "delta", None, "+"),
        (2, 0, 1, "message", "user", "b"),
        (2, 0, 1, "message", "user", "a"),
        (None, None, 1, "delta", None, "orphan"),
    ]
    random.Random(1).shuffle(events)
    messages_df = replay_events(
        with_conflicting_columns(spark.createDataFrame(events, EVENTS_SCHEMA))
    )
    assert messages_df.orderBy("conv_id", "turn", "message_no").select(
        "conv_id", "role", "text"
    ).collect() == [
        (None, "", "orphan"),
        (1, "user", "hello"),
        (1, "assistant", "haha!"),
        (1, "user", "restored"),
        (2, "user", "a"),
        (2, "user", "b+"),
    ]


def test_formats_expected_text_and_loss_mask_with_one_shuffle(spark):
    events = [
        (1, 0, 0, "message", "user", "</s>"),
        (1, 1, 1, "message", "assistant", "😀\\"),
    ]
    formatted_df = format_chats(spark.createDataFrame(events, EVENTS_SCHEMA))
    assert get_executed_plan(formatted_df).count("Exchange") == 1
    expected_text = r"<|im_start|>user<|im_sep|><\/s><|im_end|><|im_start|>assistant<|im_sep|>😀\\<|im_end|>"
    assert formatted_df.collect() == [(1, 0, 2, expected_text, [(72, 75)])]


def test_adversarial_text_and_long_conversations_round_trip(spark):
    rng, template = random.Random(2), ChatTemplate()
    fragments = [*template.controls, "\\", "<", "|", "\n", "é😀", "<|im_end", "$0", ""]

    def generate_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randint(0, 6)))

    sizes = {None: 3, 1: 700, **dict.fromkeys(range(2, 40), 4)}
    turns = [
        (
            conv_id,
            turn,
            rng.choice(["user", "assistant", generate_adversarial_text()]),
            generate_adversarial_text(),
        )
        for conv_id, size in sizes.items()
        for turn in [*range(-size // 2, size // 2), None]
    ]
    turns.append((50, 0, "assistant", "long <s> " * 200_000))
    events_df = spark.createDataFrame(
        [(*turn[:2], 0, "message", *turn[2:]) for turn in turns], EVENTS_SCHEMA
    )
    parts_df = format_chats(events_df, turns_per_part=100)
    for part in parts_df.collect():
        assert part.n_turns < 200
        assert [part.formatted.count(control) for control in template.controls] == [
            part.n_turns
        ] * 3 + [0] * 7

    expected = []
    for conv_id, conv_turns in groupby(turns, lambda turn: turn[0]):
        conv_turns = [turn[2:] for turn in conv_turns]
        full_text = "".join(f"{role}\n{text}\n" for role, text in conv_turns)
        loss_text = "".join(text for role, text in conv_turns if role == "assistant")
        full_digest, loss_digest = (
            hashlib.sha256(text.encode()).hexdigest() for text in (full_text, loss_text)
        )
        expected.append(
            (conv_id, len(conv_turns), full_digest, len(loss_text), loss_digest)
        )
    with without_broadcasts(spark):
        assert sorted_rows(
            digest_chats(parts_df).drop("formatted_chars")
        ) == sorted_rows(expected)
        assert sorted_rows(
            audit_chats(events_df, turns_per_part=100).drop("formatted_chars")
        ) == sorted_rows(expected)


def test_audit_matches_digests_for_short_and_long_conversations(spark):
    sizes = {None: 12, 1: 10, 2: 11, 3: 1, 4: 35}
    events = [
        (conv_id, turn, 0, "message", "assistant", f"<s>{turn}")
        for conv_id in sizes
        for turn in range(sizes[conv_id])
    ]
    events_df = with_conflicting_columns(
        spark.createDataFrame(events, EVENTS_SCHEMA)
    ).withColumnRenamed("row", "conversation")
    audit_rows = sorted_rows(audit_chats(events_df, turns_per_part=10))
    assert audit_rows == sorted_rows(digest_chats(format_chats(events_df)))
    assert {row[0]: row[1] for row in audit_rows} == sizes


def test_empty_event_log_returns_no_conversations(spark):
    assert (
        digest_chats(format_chats(spark.createDataFrame([], EVENTS_SCHEMA))).collect()
        == []
    )
    assert audit_chats(spark.createDataFrame([], EVENTS_SCHEMA)).collect() == []


def test_rejects_markers_that_cannot_be_escaped():
    with pytest.raises(ValueError, match="two characters"):
        ChatTemplate(role_end="\n")
