"""Tests for conversation deduplication and chat formatting. All conversations are synthetic."""

import random
from collections import defaultdict

from skytally.llm import queries
from skytally.llm.chat import format_chats, deduplicate_conversations
from tests.llm.building import with_conflicting_columns


def log(spark, rows):
    turns_df = spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    )
    return with_conflicting_columns(
        turns_df.coalesce(2), "conversation", "place", "digest", "block"
    )


def format_chatml(turns):
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns)


def test_deduplication_matches_brute_force(spark):
    rng = random.Random(0)
    choices = [("user", "a"), ("user", ""), ("user", None), (None, "a")]
    chats = [tuple(rng.choices(choices, k=rng.randint(1, 6))) for _ in range(300)]
    rows = [
        (conv_id, turn_number, *turn)
        for conv_id, chat in enumerate(chats)
        for turn_number, turn in zip(sorted(rng.sample(range(-5, 12), len(chat))), chat)
    ]
    prefixes = {chat[:length] for chat in chats for length in range(len(chat))}
    expected = {
        chats.index(chat): chats.count(chat) for chat in chats if chat not in prefixes
    }
    result_df = deduplicate_conversations(log(spark, rows + rows[::7]), block_turns=4)
    assert sorted(result_df.collect()) == sorted(expected.items())


def test_drops_prefix_snapshots_and_formats_edge_case_turns(spark):
    turns = [
        ("user", "héllo 🛫"),
        ("assistant", "hi"),
        ("user", "more"),
        ("assistant", "x" * 10**6),
    ]
    rows = [(n, i, *turn) for n in (1, 2, 3, 4) for i, turn in enumerate(turns[:n])]
    rows += [(None, None, "assistant", None), (None, 5, None, "who")]
    rows += [
        (conv_id, 0, "user", text) for conv_id in (7, 8) for text in ("tied", "turns")
    ]
    actual = {
        row.conv_id: row for row in format_chats(log(spark, rows[::-1])).collect()
    }

    assert actual.keys() == {4, None, 7}
    assert actual[4].text == format_chatml(turns)
    replies = [actual[4].text[span.start : span.end] for span in actual[4].loss_spans]
    assert replies == [f"{text}<|im_end|>\n" for _, text in turns[1::2]]
    assert actual[None].text == format_chatml([("unknown", "who"), ("assistant", "")])
    assert (actual[7].n_turns, actual[7].n_copies, actual[7].loss_spans) == (2, 2, [])


def test_splits_long_conversation_into_parts(spark):
    turns = [(("user", "assistant")[i % 2], f"turn {i}") for i in range(25)]
    turns_df = log(spark, [(1, 3 * i, *turn) for i, turn in enumerate(turns)])
    parts = format_chats(turns_df, part_turns=10).orderBy("part").collect()
    assert [(row.part, row.n_turns) for row in parts] == [(0, 10), (1, 10), (2, 5)]
    assert "".join(row.text for row in parts) == format_chatml(turns)
    assert parts[2].text[parts[2].loss_spans[0].start :].startswith("turn 21")


def test_parts_include_tied_unnumbered_and_duplicate_turns_once(spark):
    rows = [(1, (0, 7, None)[i % 3], "assistant", f"turn {i}") for i in range(23)]
    (unsplit,) = format_chats(log(spark, rows)).collect()
    parts = format_chats(log(spark, rows * 3), part_turns=5).orderBy("part").collect()
    assert [row.n_turns for row in parts] == [5, 5, 5, 5, 3]
    assert "".join(row.text for row in parts) == unsplit.text


def test_empty_input_returns_no_chats(spark):
    assert format_chats(log(spark, [])).collect() == []


def test_sample_conversations_are_formatted_in_turn_order(spark, small_dir):
    chats = defaultdict(list)
    for row in (
        queries.read_table(spark, small_dir, "conversations").orderBy("turn").collect()
    ):
        chats[row.conv_id].append((row.role, row.text))
    texts = {format_chatml(turns) for turns in chats.values()}
    expected = [
        text for text in texts if not any(t.startswith(text) for t in texts - {text})
    ]
    actual = queries.formatted_chats(spark, small_dir).collect()
    assert sorted(row.text for row in actual) == sorted(expected)
