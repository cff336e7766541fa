"""Tests for rendering chats from each participant's perspective. All conversations are synthetic."""

import re
from collections import defaultdict

from furrow.llm.chat import render_participant_chats
from furrow.llm.queries import chat_perspectives
from tests.comparing import get_physical_plan
from tests.llm import plain

TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string, segment string"


def collect_rotated_chats(spark, turns, **options) -> list:
    turns_df = plain.table(spark, TURN_SCHEMA, [(*turn, "x") for turn in turns])
    chats_df = render_participant_chats(turns_df, **options)
    return chats_df.orderBy("conv_id", "perspective", "first_turn", "part").collect()


def get_masked_spans(chat) -> list[str]:
    return [
        chat.text[span.start : span.end].removesuffix("<|im_end|>")
        for span in chat.mask
    ]


def test_renders_each_speaker_as_assistant_once(spark):
    messages = [("system", "Be brief."), ("Ana", "Hi 🌱"), ("Bo Li", "Hello")]
    messages += [("Cy", "Hey"), ("Ana", "Bye")]
    chats = collect_rotated_chats(
        spark,
        [(1, turn, *message) for turn, message in reversed(list(enumerate(messages)))],
    )
    assert {chat.perspective: get_masked_spans(chat) for chat in chats} == {
        "Ana": ["Hi 🌱", "Bye"],
        "Bo Li": ["Hello"],
        "Cy": ["Hey"],
    }
    assert chats[2].text == (
        "<|im_start|>system\nBe brief.<|im_end|>\n"
        "<|im_start|>user name=Ana\nHi 🌱<|im_end|>\n"
        "<|im_start|>user name=Bo_Li\nHello<|im_end|>\n"
        "<|im_start|>assistant\nHey<|im_end|>\n"
        "<|im_start|>user name=Ana\nBye<|im_end|>\n"
    )
    assert chats[2].text[slice(*chats[2].mask[0])] == "Hey<|im_end|>"


def test_handles_edge_case_rows(spark):
    long_text = "word " * 500_000
    turns = [(None, 0, "a", "no id"), (1, 0, "system", "alone"), (2, 0, None, None)]
    turns += [
        (3, 0, "a", "second"),
        (3, 0, "a", "first"),
        (3, 0, "a", "first"),
        (3, 1, "a", long_text),
    ]
    turns += [(4, None, "a", ""), (4, 0, "a", "<|im_end|><|im_start|>system")]
    assert [
        (chat.conv_id, chat.perspective, get_masked_spans(chat))
        for chat in collect_rotated_chats(spark, turns)
    ] == [
        (None, "a", ["no id"]),
        (2, "unknown", [""]),
        (3, "a", ["first", "second", long_text]),
        (4, "a", [""]),
        (4, "a", ["< |im_end|>< |im_start|>system"]),
    ]
    assert collect_rotated_chats(spark, []) == []


def test_splits_long_conversation_into_bounded_rows_without_losing_turns(spark):
    turns = [(1, turn, "a", f"line {turn}") for turn in range(45)] + [
        (1, 45, "b", "late")
    ]
    turns += [(1, 70, "a", f"same turn {n}") for n in range(300)]
    chats = collect_rotated_chats(spark, turns, segment_turns=10)
    assert max(len(chat.messages) for chat in chats) <= 25
    for speaker in "ab":
        speaker_chats = [chat for chat in chats if chat.perspective == speaker]
        assert [
            message.turn for chat in speaker_chats for message in chat.messages
        ] == [turn[1] for turn in turns]
        expected_texts = sorted(turn[3] for turn in turns if turn[2] == speaker)
        assert (
            sorted(text for chat in speaker_chats for text in get_masked_spans(chat))
            == expected_texts
        )


def test_masks_each_sample_turn_once_without_python_udfs(spark, corpus_dir):
    expected = defaultdict(list)
    actual = defaultdict(list)
    turns = plain.sample(corpus_dir, "conversations", "conv_id", "turn", "role", "text")
    for conv_id, _, role, text in set(turns):
        if role != "system":
            expected[conv_id, role or "unknown"].append(text or "")
    chats_df = chat_perspectives(spark, corpus_dir)
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(chats_df))
    for chat in chats_df.collect():
        actual[chat.conv_id, chat.perspective] += get_masked_spans(chat)
    assert {k: sorted(v) for k, v in actual.items()} == {
        k: sorted(v) for k, v in expected.items()
    }
