import math
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from skytally.llm import queries
from skytally.llm.lattice_likelihood import (
    END_TOKEN,
    Lattice,
    PieceTrie,
    piece_probabilities,
    score_documents,
)
from tests.llm.building import (
    make_corpus_df,
    documents,
    lower_ascii,
    make_edge_case_documents,
    generate_text,
    split_words,
)


def enumerate_segmentations(word, pieces):
    if not word:
        yield []
    for end in range(1, len(word) + 1):
        if word[:end] in pieces:
            yield from (
                [word[:end], *rest]
                for rest in enumerate_segmentations(word[end:], pieces)
            )


def marginal_likelihood(word, probs):
    return sum(
        math.prod(map(probs.get, path)) for path in enumerate_segmentations(word, probs)
    )


def assert_base_matches_brute_force(actual, rows, is_held_out):
    tokenized = [
        (doc_id, [*split_words(lower_ascii(text)), None]) for doc_id, text, *_ in rows
    ]
    train_counts = Counter(
        token
        for doc_id, tokens in tokenized
        if not is_held_out(doc_id)
        for token in tokens
    )
    total = train_counts.total()
    assert len(actual) == len(rows)
    actual = {(row.doc_id, row.n_tokens): row for row in actual}
    for doc_id, tokens in tokenized:
        row = actual[doc_id, len(tokens)]
        n_known = sum(token in train_counts for token in tokens)
        assert (row.held_out, row.n_known, row.train_tokens) == (
            is_held_out(doc_id),
            n_known,
            total,
        )
        base_score = sum(
            math.log10((train_counts[token] + 1) / (total + len(train_counts) + 1))
            for token in tokens
        )
        assert row.base_score == pytest.approx(base_score, rel=1e-10)
        assert -math.inf < row.score < 0


def test_forward_backward_matches_exhaustive_enumeration():
    probs = {b" ": 0.1, b"a": 0.2, b"b": 0.1, b" a": 0.15, b"ab": 0.25, b"bab": 0.2}
    words = [b"abab", b"b", b"aababb"]
    frequencies = np.array([2, 1, 5])
    lattice = Lattice(words, PieceTrie(list(probs)), np.log(list(probs.values())))
    marginals = [marginal_likelihood(b" " + word, probs) for word in words]
    assert np.exp(lattice.log_likelihoods()) == pytest.approx(marginals)

    counts = dict.fromkeys(probs, 0.0)
    for word, frequency, marginal in zip(words, frequencies, marginals):
        for path in enumerate_segmentations(b" " + word, probs):
            for piece in path:
                counts[piece] += frequency * math.prod(map(probs.get, path)) / marginal
    assert lattice.expected_counts(frequencies, len(counts)) == pytest.approx(
        list(counts.values())
    )


def test_score_is_log_marginal_likelihood_of_full_text(spark, vocabulary):
    texts = [None, "The  cat\nsat", "né 🛫"]
    probs = piece_probabilities(vocabulary)
    assert math.fsum(probs.values()) == pytest.approx(1)
    scored_df = score_documents(
        make_corpus_df(spark, documents(texts)), vocabulary, held_out=lit(True)
    )
    normalized = [
        "".join(f" {word}" for word in split_words(lower_ascii(text))) for text in texts
    ]
    expected = [
        math.log10(marginal_likelihood(text.encode() + END_TOKEN, probs))
        for text in normalized
    ]
    assert [
        row.score for row in scored_df.orderBy("doc_id").collect()
    ] == pytest.approx(expected)


def test_edge_case_rows_get_exact_counts_and_finite_scores(spark, vocabulary):
    rows = [
        *documents([*(generate_text(seed, 50) for seed in range(9)), "ab" * 10_000]),
        *make_edge_case_documents(),
    ]
    scored_df = score_documents(
        make_corpus_df(spark, rows), vocabulary, col("doc_id") % 5 == 1, hot_words=20
    )
    assert_base_matches_brute_force(
        scored_df.collect(), rows, lambda i: i is None or i % 5 == 1
    )


def test_adaptation_improves_held_out_sample_scores(
    spark, medium_dir, sample_documents, vocabulary
):
    def is_held_out(doc_id):
        return zlib.crc32(str(doc_id).encode()) % 7 == 2

    adapted = queries.lattice_scores(spark, medium_dir).collect()
    assert_base_matches_brute_force(adapted, sample_documents.values(), is_held_out)
    docs_df = queries.read_table(spark, medium_dir, "documents")
    unadapted_df = score_documents(docs_df, vocabulary, lit(True), adapt_passes=0)
    unadapted_scores = dict(unadapted_df.select("doc_id", "score").collect())
    assert (
        np.mean(
            [
                row.score > unadapted_scores[row.doc_id]
                for row in adapted
                if row.held_out
            ]
        )
        > 0.98
    )


def test_empty_input_returns_no_scores(no_documents, vocabulary):
    assert score_documents(no_documents, vocabulary, lit(False)).collect() == []
