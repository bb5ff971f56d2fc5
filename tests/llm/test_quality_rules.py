from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, lit

from skytally.llm import quantile_sketch, queries
from skytally.llm.quality_rules import drop_low_quality, evaluate_quality
from tests.llm.building import (
    make_corpus_df,
    documents,
    make_edge_case_documents,
    generate_text,
    split_words,
)


def brute_force_counts(text):
    words = split_words(text)
    trigrams = [tuple(words[start : start + 3]) for start in range(len(words) - 2)]
    counts = Counter(trigrams)
    repeated_positions = {
        start + i
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for i in range(3)
    }
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    return (
        len(words),
        sum(map(len, words)),
        sum(char in "#*$%&|<>" for char in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words),
    )


def extract_counts(row):
    counts = (
        row.n_words,
        row.word_chars,
        row.n_symbols,
        row.n_dup_lines,
        row.n_repeat_words,
    )
    return (*counts, row.base_failed)


def make_markup_text(seed):
    return generate_text(seed, 100).replace(" ", "| ")


def make_repetitive_text(n_unique_words):
    return " ".join(["again"] * 30 + [f"word{i}" for i in range(n_unique_words)])


ROWS = [
    *documents([generate_text(seed, 100) for seed in range(120)], source="books"),
    *documents([make_markup_text(seed) for seed in range(40)], 200, source="tables"),
    (300, make_markup_text(300), "xx", "books"),
    (301, make_markup_text(301), "xx", "tiny source"),
    (302, make_markup_text(302), "tiny language", "tables"),
    *documents(
        [
            generate_text(1, 49),
            generate_text(1, 50),
            make_repetitive_text(30),
            make_repetitive_text(29),
        ],
        400,
    ),
    *documents(["a a a", "a a a a", "a b c x a b c", "spam " * 50_000], 500),
    *make_edge_case_documents(),
]


@pytest.fixture(scope="module")
def verdicts(spark):
    return evaluate_quality(make_corpus_df(spark, ROWS)).collect()


def test_counts_match_brute_force(verdicts):
    expected = Counter((doc_id, brute_force_counts(text)) for doc_id, text, *_ in ROWS)
    assert Counter((row.doc_id, extract_counts(row)) for row in verdicts) == expected
    assert not any(row.kept for row in verdicts if row.base_failed)


def test_value_equal_to_threshold_passes(verdicts):
    failed = {row.doc_id: row.base_failed for row in verdicts}
    assert [failed[doc_id] for doc_id in range(400, 404)] == [True, False, False, True]


def test_keeps_markup_only_in_groups_where_it_is_typical(verdicts):
    by_id = {row.doc_id: row for row in verdicts}
    assert all(
        by_id[doc_id].kept
        for doc_id in (*range(120), *range(200, 240), 9100, None, 9102)
    )
    for doc_id in (300, 301, 302):
        assert (by_id[doc_id].kept, by_id[doc_id].broken_rules) == (False, ["symbols"])


def test_filter_returns_passing_rows_with_all_columns(spark, verdicts):
    docs_df = make_corpus_df(spark, ROWS)
    filtered_df = drop_low_quality(docs_df)
    assert filtered_df.columns == docs_df.columns
    expected = Counter(row.doc_id for row in verdicts if row.kept)
    assert Counter(row.doc_id for row in filtered_df.collect()) == expected


def test_empty_input_returns_no_results(no_documents):
    assert evaluate_quality(no_documents).collect() == []


def test_sample_results_agree_with_quality_labels(
    spark, medium_dir, sample_documents, sample_labels
):
    results = queries.document_quality(spark, medium_dir).collect()
    expected = {
        doc_id: brute_force_counts(row.text) for doc_id, row in sample_documents.items()
    }
    assert {row.doc_id: extract_counts(row) for row in results} == expected
    labelled = [
        row for row in results if row.doc_id in sample_labels and not row.base_failed
    ]
    assert (
        np.mean([row.kept for row in labelled if sample_labels[row.doc_id].quality])
        > 0.98
    )
    assert (
        np.mean([row.kept for row in labelled if not sample_labels[row.doc_id].quality])
        < 0.1
    )


def test_merged_sketch_quantiles_are_within_error_bound(spark):
    df = spark.range(1000).select(
        (col("id") % 7).alias("part"), expr("id * id AS value")
    )
    sketches_df = quantile_sketch.sketch(
        df.withColumn("whole", lit("all")), ["whole", "part"]
    )
    merged_df = quantile_sketch.merge(sketches_df, ["whole"])
    (quantiles,) = quantile_sketch.estimate_quantiles(
        merged_df, ["whole"], {"low": 0.001, "mid": 0.5}
    ).collect()
    assert (quantiles.weight, quantiles.low) == (1000, 0.0)
    assert quantiles.mid == pytest.approx(499**2, rel=quantile_sketch.RELATIVE_ERROR)
