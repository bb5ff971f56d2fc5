import os
import random
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor

from skytally.llm import queries
from skytally.llm.piece_encoding import decode, encode
from skytally.llm.piece_lattice import encode_words
from skytally.llm.vocabulary import DEFAULT_MODEL, Vocabulary
from tests.llm.building import make_corpus_df, documents, make_edge_case_documents


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        model_file=str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL))
    )


def test_sample_token_ids_match_sentencepiece(
    spark, medium_dir, sample_documents, library
):
    actual = queries.piece_round_trip(spark, medium_dir).collect()
    expected = {
        doc_id: library.encode(row.text) for doc_id, row in sample_documents.items()
    }
    assert {row.doc_id: row.ids for row in actual} == expected
    assert all(row.round_trip and row.n_tokens == len(row.ids) for row in actual)


def test_edge_case_token_ids_match_sentencepiece(spark, vocabulary, library):
    rng = random.Random(0)
    pieces = list(vocabulary.pieces)
    # Synthetic strings that concatenate pieces or produce many ties between BPE merges.
    concatenated = ["".join(rng.choices(pieces, k=30)) for _ in range(200)]
    tied = ["".join(rng.choices("aal.-=* \r", k=60)) for _ in range(200)]
    runs = [
        f"{char * length}x{char * length}"
        for char in " .-=a"
        for length in range(1, 40)
    ]
    rows = [
        *documents([*concatenated, *tied, *runs, "a▁b <s> <0x41>"]),
        *make_edge_case_documents(),
    ]
    actual = encode(make_corpus_df(spark, rows), vocabulary, common_words=50).collect()
    expected = Counter(
        (
            doc_id,
            str(None if text is None else library.encode(text)),
            "▁" not in (text or ""),
        )
        for doc_id, text, *_ in rows
    )
    assert (
        Counter((row.doc_id, str(row.ids), row.round_trip) for row in actual)
        == expected
    )


@pytest.mark.parametrize("longest_run", [7, 256])
def test_long_run_token_ids_match_sentencepiece(
    spark, vocabulary, library, longest_run
):
    rng = random.Random(1)
    # Synthetic runs with no safe split point: a piece could span any character boundary.
    random_runs = [
        "".join(rng.choices(alphabet, k=3_000))
        for alphabet in ("acgt", "etao", "онаст", "-=")
    ]
    periodic_runs = [
        f"x{unit * count}"
        for unit in (" ", "-", "a", "ab", "—")
        for count in (257, 1_001)
    ]
    texts = [*random_runs, *periodic_runs, "the" * 30_000]
    encoded_df = encode(
        make_corpus_df(spark, documents(texts)), vocabulary, longest_run=longest_run
    )
    assert [
        row.ids for row in encoded_df.orderBy("doc_id").collect()
    ] == library.encode(texts)


def test_encode_decode_round_trip(spark, vocabulary):
    rows = [
        *documents(["ab" * 100_000, " " * 5_000, "  led by spaces "]),
        *make_edge_case_documents(),
    ]
    encoded_df = encode(make_corpus_df(spark, rows), vocabulary)
    decoded = encoded_df.select("doc_id", decode(col("ids"), vocabulary)).collect()
    assert Counter(map(tuple, decoded)) == Counter(row[:2] for row in rows)


def test_decode_handles_special_and_invalid_ids(spark, vocabulary, library):
    lead_byte_id = vocabulary.first_byte_id + 0xC3
    rows = [
        ([1, *library.encode("hi"), None, -5, 10**6, 2],),
        ([lead_byte_id],),
        ([],),
        (None,),
    ]
    ids_df = spark.createDataFrame(rows, "ids array<int>").coalesce(1)
    decoded = ids_df.select(decode(col("ids"), vocabulary)).collect()
    assert [text for (text,) in decoded] == ["hi", "\ufffd", "", None]


def test_unigram_model_selects_viterbi_path(spark):
    # Synthetic model for which greedy longest-match segmentation is suboptimal.
    scores = {
        "a": -3.0,
        "b": -3.1,
        "c": -3.2,
        "ab": -2.5,
        "bc": -1.0,
        "abc": -4.5,
        "cab": -9.0,
    }
    pieces = {
        piece: (300 + i, score) for i, (piece, score) in enumerate(scores.items())
    }
    words_df = spark.createDataFrame([("abc",), ("abcab",), ("abéc",)], "word string")
    actual = dict(
        encode_words(
            words_df, Vocabulary(pieces, first_byte_id=0, merges=False)
        ).collect()
    )
    assert actual == {
        "abc": [300, 304],
        "abcab": [300, 304, 303],
        "abéc": [303, 0xC3, 0xA9, 302],
    }


def test_splitting_long_runs_preserves_viterbi_path(spark):
    # Synthetic model with tied paths, and random runs over its alphabet.
    scores = {
        "a": -2.0,
        "b": -2.0,
        "aa": -4.0,
        "ab": -2.5,
        "ba": -1.5,
        "bb": -5.0,
        "aba": -3.0,
    }
    pieces = {
        piece: (300 + i, score) for i, (piece, score) in enumerate(scores.items())
    }
    model = Vocabulary(pieces, first_byte_id=0, merges=False)
    rng = random.Random(2)
    texts = ["".join(rng.choices("ab", k=300)) for _ in range(10)]
    words_df = spark.createDataFrame([(f" {text}",) for text in texts], "word string")
    unsplit_ids = dict(encode_words(words_df, model).collect())
    encoded_df = encode(
        make_corpus_df(spark, documents(texts)), model, longest_run=8
    ).orderBy("doc_id")
    assert [row.ids for row in encoded_df.collect()] == [
        unsplit_ids[f" {text}"] for text in texts
    ]


def test_empty_input_returns_no_token_ids(no_documents, vocabulary):
    assert encode(no_documents, vocabulary).collect() == []
