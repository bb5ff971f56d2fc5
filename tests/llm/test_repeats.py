import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from skytally.llm import queries
from skytally.llm.repeats import split_on_repeats, remove_spans, find_repeated_spans
from skytally.llm.suffix_array import SuffixArrayShard, sort_suffixes
from tests.llm.building import (
    make_corpus_df,
    documents,
    make_edge_case_documents,
    generate_text,
)


def brute_force_remove_repeats(texts, window_size):
    """Yield each text's repeated spans and the bytes that remain after removing them."""

    def sliding_windows(text):
        return [
            text[start : start + window_size]
            for start in range(len(text) - window_size + 1)
        ]

    window_counts = Counter(
        window for text in texts for window in sliding_windows(text)
    )
    for text in texts:
        mask = bytearray(len(text))
        for start, window in enumerate(sliding_windows(text)):
            if window_counts[window] > 1:
                mask[start : start + window_size] = b"x" * window_size
        spans = tuple(match.span() for match in re.finditer(b"x+", mask))
        yield spans, bytes(byte for byte, is_masked in zip(text, mask) if not is_masked)


def brute_force_passage_stats(texts):
    """Yield the count and total bytes of each text's repeated passages of over 50 words.

    Passages are built from 250-byte repeats, plus 101-byte repeats in dense regions, where a
    249-byte window holds at least 51 words.
    """
    dense_spans = []
    for text_idx, text in enumerate(texts):
        mask = bytearray(len(text))
        for start in range(len(text)):
            if len(text[start : start + 249].split()) > 50:
                mask[start : start + 249] = b"x" * 249
        dense_spans += [(text_idx, *match.span()) for match in re.finditer(b"x+", mask)]
    dense_texts = [texts[text_idx][start:end] for text_idx, start, end in dense_spans]
    full_spans = [(text_idx, 0, len(text)) for text_idx, text in enumerate(texts)]
    removals = [
        *brute_force_remove_repeats(texts, 250),
        *brute_force_remove_repeats(dense_texts, 101),
    ]

    repeat_masks = [bytearray(len(text)) for text in texts]
    for (text_idx, offset, _), (spans, _) in zip(full_spans + dense_spans, removals):
        for start, end in spans:
            repeat_masks[text_idx][offset + start : offset + end] = b"x" * (end - start)
    for text, mask in zip(texts, repeat_masks):
        passages = [text[slice(*match.span())] for match in re.finditer(b"x+", mask)]
        sizes = [len(passage) for passage in passages if len(passage.split()) > 50]
        yield len(sizes), sum(sizes)


def assert_removal_matches_brute_force(spark, rows, window_size, **options):
    texts = [(text or "").encode() for _, text, *_ in rows]
    removals = zip(rows, texts, brute_force_remove_repeats(texts, window_size))
    expected = Counter((row[0], len(text), *removal) for row, text, removal in removals)
    actual = split_on_repeats(
        make_corpus_df(spark, rows), window_size, **options
    ).collect()
    assert expected == Counter(
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.spans)), bytes(row.kept))
        for row in actual
    )


SEGMENTS = st.lists(st.sampled_from(b"\x00\x01a\xff"), min_size=5, max_size=40).map(
    bytes
)


@settings(deadline=None, database=None)
@given(SEGMENTS, st.integers(1, 45))
def test_two_stage_sorting_orders_all_suffixes(text, depth):
    padded = text + b"\x00\x01" + bytes(depth)
    bounds = np.array([0]), np.array([len(text) - 1])
    suffix_array = sort_suffixes(np.frombuffer(padded, np.uint8), *bounds, depth)
    prefixes = [padded[start : start + depth] for start in suffix_array]
    assert sorted(suffix_array) == list(range(len(text))) and prefixes == sorted(
        prefixes
    )


@settings(deadline=None, database=None)
@given(st.lists(SEGMENTS, min_size=1, max_size=5), st.integers(1, 5))
def test_shard_repeats_match_brute_force(segments, depth):
    ranges = zip(*SuffixArrayShard(segments, depth).repeated())
    removals = enumerate(brute_force_remove_repeats(segments, depth))
    expected = {
        (idx, pos)
        for idx, (spans, _) in removals
        for span in spans
        for pos in range(*span)
    }
    assert {
        (idx, pos) for idx, start, end in ranges for pos in range(start, end)
    } == expected


def test_removal_matches_brute_force_on_edge_cases(spark):
    passage = generate_text(1, 200)[:400]
    too_short = generate_text(2, 200)[:399]
    internal_repeat = generate_text(3, 100)
    texts = [
        f"1{passage}2",
        f"3{passage}4",
        f"5{too_short}6",
        f"7{too_short}8",
        f"{internal_repeat} - {internal_repeat}",
    ]
    halves = [
        generate_text(4, 100)[:250],
        generate_text(4, 100)[250:],
        generate_text(4, 100),
    ]
    periodic = ["y" * 400, "z" * 401, "ab" * 201, "x" * 300_000, "日本語" * 100]
    rows = [
        *documents([*texts, *halves, *periodic, *[generate_text(5, 90)] * 30]),
        *make_edge_case_documents(),
    ]
    assert_removal_matches_brute_force(spark, rows, 400)


def test_finds_all_repeats_with_skewed_anchors(spark):
    rng = random.Random(0)
    passage = generate_text(1, 12)

    def generate_noise(length):
        return "".join(rng.choices("01", k=length))

    fragments = [passage[rng.randint(0, 30) : rng.randint(40, 80)] for _ in range(150)]
    texts = [
        generate_noise(rng.randint(0, 40))
        + fragment
        + generate_noise(rng.randint(0, 40))
        for fragment in fragments
    ]
    assert_removal_matches_brute_force(spark, documents(texts), 32, crowd=3)


def test_removal_matches_brute_force_on_sample_documents(spark, small_dir):
    rows = queries.read_table(spark, small_dir, "documents").collect()
    texts = [row.text.encode() for row in rows]
    reference = zip(
        rows,
        texts,
        brute_force_remove_repeats(texts, 400),
        brute_force_passage_stats(texts),
    )
    expected = {
        (
            row.doc_id,
            len(text),
            len(text) - len(remaining),
            len(spans),
            hashlib.sha256(remaining).hexdigest(),
        )
        + passage_stats
        for row, text, (spans, remaining), passage_stats in reference
    }
    assert (
        set(map(tuple, queries.repeated_passages(spark, small_dir).collect()))
        == expected
    )


def test_reports_repeats_over_fifty_words_even_below_removal_threshold(spark, tmp_path):
    rng = random.Random(0)

    def generate_words(count, word_length, alphabet="abcdefgh"):
        return " ".join(
            "".join(rng.choices(alphabet, k=word_length)) for _ in range(count)
        )

    # Synthetic passages, from the minimum size of 51 words up to the removal threshold.
    padded = [
        f"{generate_words(1, word_length)} {generate_words(50, 3)}"
        for word_length in (49, 50, 199, 200)
    ]
    reported = [generate_words(51, 1), generate_words(60, 2, "àéîõü"), *padded]
    assert [len(passage.encode()) for passage in reported] == [
        101,
        299,
        249,
        250,
        399,
        400,
    ]
    internal_repeat = generate_words(51, 2)
    texts = [None, "", generate_words(400, 1), f"{internal_repeat}|{internal_repeat}"]
    expected = [(0, 0, 0), (0, 0, 0), (0, 0, 0), (0, 2, 2 * len(internal_repeat))]
    for passage in [
        *reported,
        generate_words(50, 1),
        generate_words(50, 6),
        generate_words(50, 9),
    ]:
        size = len(passage.encode())
        removed_bytes = size if size >= 400 else 0
        for separator in "12":
            texts.append(
                separator.join(
                    [
                        generate_text(len(texts), 70),
                        passage,
                        generate_text(100 + len(texts), 70),
                    ]
                )
            )
            expected.append(
                (removed_bytes, 1, size)
                if passage in reported
                else (removed_bytes, 0, 0)
            )
    make_corpus_df(spark, documents(texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )

    actual = queries.repeated_passages(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert [
        (row.n_removed, row.n_passages, row.n_passage_bytes) for row in actual
    ] == expected


def test_removes_whole_multibyte_character_at_span_boundary(spark):
    # é and è share their first UTF-8 byte, so the repeat ends mid-character.
    corpus_df = make_corpus_df(
        spark, documents(["1 shared part é1", "2 shared part è2", None, "", "alone"])
    )
    deduped_df = remove_spans(corpus_df, find_repeated_spans(corpus_df, min_bytes=10))
    assert deduped_df.columns == corpus_df.columns
    texts = [row.text for row in deduped_df.orderBy("doc_id").collect()]
    assert texts == ["11", "22", None, "", "alone"]


def test_empty_table_has_no_repeats(no_documents):
    assert split_on_repeats(no_documents).collect() == []
    with pytest.raises(ValueError, match="positive"):
        split_on_repeats(no_documents, min_bytes=0)
