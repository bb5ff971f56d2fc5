"""Identify the languages of a document with a mixture model.

Each word is generated by one language, with a likelihood given by its character n-grams.
Expectation-maximisation estimates the proportions for a set of languages, and another language is
added only if it improves the likelihood by more than a penalty. Based on Lui, Lau and Baldwin,
"Automatic detection and language identification of multilingual documents" (2014).
"""

import math
import sys
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, struct

from skytally.llm.corpus import text_bytes
from skytally.llm.execution import Batches, Columns, split_batches, map_batches

UNDETERMINED_LANGUAGE = "und"

# Number of hash buckets for n-grams of one to three characters: 0.5 MB per language.
_BUCKET_BITS = 17
_NUM_BUCKETS = 2**_BUCKET_BITS
MAX_LANGUAGES = 256

# An odd multiplier with well-mixed bits: 2**32 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)

# Interpolation weight of the mean distribution across all languages.
_SMOOTHING = 0.01


@dataclass(frozen=True)
class LanguageModel:
    """The sorted language labels and the log probability of each n-gram bucket per language."""

    languages: list[str]
    log_chances: np.ndarray


def train_language_model(documents: DataFrame) -> LanguageModel:
    """Train a model on the n-gram counts of the full `text` of each row with a non-null `lang`.

    Duplicate rows are all counted. Languages whose texts contain no letters are omitted. More than
    `MAX_LANGUAGES` labels raise a ValueError, since every task needs the whole model.
    """
    labelled = documents.filter(col("lang").isNotNull()).select("lang", text_bytes())
    if labelled.select("lang").distinct().count() > MAX_LANGUAGES:
        raise ValueError(f"there are more than {MAX_LANGUAGES} languages")

    def count_ngrams(batches: Batches) -> Iterator[Columns]:
        letter_table = _build_letter_table()
        counts_by_lang = defaultdict(lambda: np.zeros(_NUM_BUCKETS, np.int64))
        for chunk in split_batches(batches):
            for lang, text in zip(chunk["lang"].to_pylist(), chunk["text"].to_pylist()):
                np.add.at(
                    counts_by_lang[lang], _hash_ngrams(text, letter_table)[0].ravel(), 1
                )
        for lang, counts in counts_by_lang.items():
            buckets = np.flatnonzero(counts)
            yield {
                "lang": [lang] * len(buckets),
                "bucket": buckets,
                "seen": counts[buckets],
            }

    partial_counts = map_batches(
        labelled, count_ngrams, "lang string, bucket int, seen long"
    )
    totals = partial_counts.groupBy("lang", "bucket").agg(F.sum("seen").alias("seen"))
    entries = collect_list(struct("bucket", "seen")).alias("entries")
    table = totals.groupBy("lang").agg(entries).toArrow().sort_by("lang")

    probs = np.zeros((_NUM_BUCKETS, len(table)), np.float32)
    for lang_idx, lang_entries in enumerate(table["entries"]):
        buckets, counts = (
            column.to_numpy() for column in lang_entries.values.flatten()
        )
        probs[buckets, lang_idx] = counts / counts.sum()
    pooled = (probs.sum(axis=1, keepdims=True) + 1 / _NUM_BUCKETS) / (len(table) + 1)
    smoothed = (1 - _SMOOTHING) * probs + _SMOOTHING * pooled
    return LanguageModel(table["lang"].to_pylist(), np.log(smoothed))


def identify_languages(
    documents: DataFrame, model: LanguageModel, penalty: float = 4.0
) -> DataFrame:
    """Return one row per input row with its language `proportions` and dominant language.

    `lang_pred` is the dominant language and `score` is its proportion. Predictions use the full
    `text` and no other column. Each additional language must improve the log likelihood by more
    than `penalty` plus half the log of the word count.

    Null texts and texts without letters are labelled `und` with score 0, as are all texts if the
    model is empty. Ties go to the language that sorts first. Duplicate rows get the same result.
    """
    log_probs_bc = documents.sparkSession.sparkContext.broadcast(model.log_chances)
    languages = model.languages

    def estimate_proportions(
        text: bytes, letter_table: np.ndarray
    ) -> list[tuple[str, float]]:
        buckets, word_starts = _hash_ngrams(text, letter_table)
        if not languages or not len(word_starts):
            return []
        selected, proportions = infer_mixture(
            _score_words(buckets, word_starts, log_probs_bc.value), penalty
        )
        pairs = zip(
            (languages[lang_idx] for lang_idx in selected), proportions.tolist()
        )
        return sorted(pairs, key=lambda pair: (-pair[1], pair[0]))

    def predict_languages(batches: Batches) -> Iterator[Columns]:
        letter_table = _build_letter_table()
        for chunk in split_batches(batches):
            mixtures = [
                estimate_proportions(text, letter_table)
                for text in chunk["text"].to_pylist()
            ]
            labels, scores = zip(
                *(
                    mixture[0] if mixture else (UNDETERMINED_LANGUAGE, 0.0)
                    for mixture in mixtures
                )
            )
            yield {
                "doc_id": chunk["doc_id"],
                "lang_pred": labels,
                "score": scores,
                "proportions": mixtures,
            }

    texts = documents.select(col("doc_id").cast("long"), text_bytes())
    schema = (
        "doc_id long, lang_pred string, score double, proportions map<string, double>"
    )
    return map_batches(texts, predict_languages, schema)


def infer_mixture(scores: np.ndarray, penalty: float) -> tuple[list[int], np.ndarray]:
    """Select languages and their proportions from a language-by-word matrix of log likelihoods.

    Greedy forward selection starts from the best single language. The next candidate is the one
    with the largest total gain over the words it explains better than the current mixture.
    """
    scores = np.maximum(scores - scores.max(axis=0), -50.0)
    selected = [int(scores.sum(axis=1).argmax())]
    proportions = np.ones(1)
    log_likelihoods = scores[selected[0]]
    min_gain = penalty + math.log(scores.shape[1]) / 2
    while len(selected) < len(scores):
        potential_gains = np.maximum(scores - log_likelihoods, 0.0).sum(axis=1)
        potential_gains[selected] = -1.0
        trial = [*selected, int(potential_gains.argmax())]
        trial_proportions, trial_log_likelihoods = _run_em(np.exp(scores[trial]))
        if trial_log_likelihoods.sum() - log_likelihoods.sum() <= min_gain:
            break
        selected = trial
        proportions = trial_proportions
        log_likelihoods = trial_log_likelihoods
    return selected, proportions


def _run_em(likelihoods: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Run EM to convergence and return the proportions and each word's log likelihood."""
    num_languages, num_words = likelihoods.shape
    proportions = np.full(num_languages, 1 / num_languages)
    while True:
        updated = proportions * (
            likelihoods @ (1 / num_words / (proportions @ likelihoods))
        )
        if max(map(abs, (updated - proportions).tolist())) < 1e-3:
            return updated / updated.sum(), np.log(updated @ likelihoods)
        proportions = updated


def _build_letter_table() -> np.ndarray:
    """Build a lookup table that maps letter code points to themselves and all others to 0."""
    code_points = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    return code_points * np.char.isalpha(code_points.view("U1"))


def _hash_ngrams(
    text: bytes, letter_table: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram buckets, shaped (3, letters), and the column indices where words start."""
    padded = f" {text.decode(errors='replace').lower()} "
    code_points = letter_table.take(np.frombuffer(padded.encode("utf-32-le"), "<u4"))
    positions = np.flatnonzero(code_points != 0)
    previous = code_points[positions - 1]
    unigrams = code_points[positions] * _HASH_MULTIPLIER
    bigrams = (unigrams + previous) * _HASH_MULTIPLIER
    trigrams = (bigrams + code_points[positions + 1]) * _HASH_MULTIPLIER
    return np.stack([unigrams, bigrams, trigrams]) >> 32 - _BUCKET_BITS, np.flatnonzero(
        previous == 0
    )


def _score_words(
    buckets: np.ndarray, word_starts: np.ndarray, log_probs: np.ndarray
) -> np.ndarray:
    """Return word log likelihoods, with one row per language.

    The three n-gram orders cover the same letters, so their scores are averaged.
    """
    per_letter = sum(log_probs.take(row, axis=0) for row in buckets) / len(buckets)
    return np.add.reduceat(
        per_letter.T.astype(np.float64, order="C"), word_starts, axis=1
    )
