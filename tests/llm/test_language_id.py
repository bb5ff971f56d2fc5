import zlib
from collections import Counter

import numpy as np
import pytest

from skytally.llm import queries
from skytally.llm.language_id import (
    identify_languages,
    infer_mixture,
    train_language_model,
)
from tests.llm.building import (
    make_corpus_df,
    documents,
    make_edge_case_documents,
    generate_text,
)

# Syllables for three synthetic languages.
SYLLABLES = {
    "north": "sk ø fj el da un",
    "south": "ci ão lu el da mo",
    "west": "th wy ll oe da un",
}


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (seed, generate_text(seed, 300, syllables), lang, None)
        for lang, syllables in SYLLABLES.items()
        for seed in range(5)
    ]
    invalid_rows = [
        (7, None, "north", "a"),
        (8, "123", "digits", "a"),
        (9, "text", None, "a"),
    ]
    return train_language_model(make_corpus_df(spark, rows + invalid_rows))


def test_training_ignores_rows_without_label_or_letters(model):
    assert model.languages == ["north", "south", "west"]
    assert np.exp(model.log_chances.astype(float)).sum(axis=0) == pytest.approx(
        1, abs=1e-4
    )


def test_recovers_languages_and_proportions_of_mixed_text(spark, model):
    mixtures = [
        {"west": 200},
        {"north": 140, "south": 60},
        {"north": 40, "south": 100, "west": 60},
    ]
    texts = [
        " ".join(generate_text(99, n, SYLLABLES[lang]) for lang, n in m.items())
        for m in mixtures
    ]
    docs_df = make_corpus_df(spark, documents(texts, lang="misleading"))
    for row, mixture in zip(
        identify_languages(docs_df, model).orderBy("doc_id").collect(), mixtures
    ):
        expected = {lang: n_words / 200 for lang, n_words in mixture.items()}
        assert row.proportions == pytest.approx(expected, abs=0.06)
        assert (row.lang_pred, row.score) == max(
            row.proportions.items(), key=lambda pair: pair[1]
        )


def test_extra_language_must_outweigh_penalty_and_ties_select_first():
    scores = np.array([[0.0] * 99 + [-10.0], [-10.0] * 99 + [0.0]])
    assert infer_mixture(scores, penalty=0.0)[0] == [0, 1]
    assert infer_mixture(scores, penalty=4.0)[0] == [0]
    assert infer_mixture(np.zeros((3, 5)), penalty=4.0)[0] == [0]


def test_every_edge_case_row_gets_a_prediction(spark, model):
    rows = make_edge_case_documents()
    predictions = identify_languages(make_corpus_df(spark, rows), model).collect()
    expected = Counter(
        (doc_id, any(map(str.isalpha, text or ""))) for doc_id, text, *_ in rows
    )
    assert (
        Counter((row.doc_id, row.lang_pred in SYLLABLES) for row in predictions)
        == expected
    )
    assert all(
        (row.lang_pred == "und") == (row.score == 0) and row.score <= 1
        for row in predictions
    )


def test_handles_empty_input_and_empty_training_set(spark, model, no_documents):
    assert identify_languages(no_documents, model).collect() == []
    result_df = identify_languages(
        make_corpus_df(spark, documents(["text"])), train_language_model(no_documents)
    )
    assert result_df.collect() == [(0, "und", 0.0, {})]


def test_accuracy_on_held_out_sample_documents(spark, medium_dir, sample_documents):
    predictions = queries.language_predictions(spark, medium_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in predictions
    )
    correct = [
        row.lang_pred == sample_documents[row.doc_id].lang
        for row in predictions
        if row.held_out
    ]
    assert len(predictions) == len(sample_documents) and np.mean(correct) > 0.98
