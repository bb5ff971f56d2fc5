"""Score documents by their probability under a unigram model of subword pieces.

A text is a sequence of space-prefixed words followed by an end token. Its probability is the sum
over all segmentations into pieces. Pieces never cross word boundaries, so that sum factorises over
words, and the forward algorithm runs once per distinct word in the corpus.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit

from skytally.llm.corpus import select_with_key, text_bytes
from skytally.llm.execution import (
    Batches,
    Columns,
    split_batches,
    map_batches,
    item_row_indices,
    stage,
)
from skytally.llm.sharded_sums import hash_words, sum_weights
from skytally.llm.vocabulary import Vocabulary
from skytally.llm.word_counts import count_distinct_words

# Words never contain whitespace, so these can mark the end of a text and delimit words in a batch.
END_TOKEN = b"\f"
_WORD_SEPARATOR = b"\n"

# Total pseudo-count, in observed pieces, given to the vocabulary's own scores.
PRIOR_WEIGHT = 1000.0

_WORDS_PER_TASK = 100_000


def score_documents(
    documents: DataFrame,
    vocabulary: Vocabulary,
    held_out: Column,
    adapt_passes: int = 2,
    hot_words: int = 2**19,
) -> DataFrame:
    """Return one row per input row, with the log10 probability of its full text as `score`.

    The vocabulary provides the pieces and their initial probabilities. Each of the `adapt_passes`
    reweights them by their expected counts in the documents that are not `held_out`; no pieces are
    added or removed. `base_score` is the same metric under a word model with add-one smoothing,
    trained on `train_tokens` tokens. Of the text's `n_tokens`, `n_known` were seen in training.

    ASCII letters are lowercased. A null text is treated as empty and has only the end token. Scores
    are always finite because single bytes are also pieces. Duplicate rows all count in training and
    get the same scores. Rows where `held_out` is null are held out.
    """
    texts = select_with_key(
        documents, text_bytes(), coalesce(held_out, lit(True)).alias("held_out")
    )
    words = stage(_count_tokens(texts), "lattice-words")
    num_distinct, num_known, num_train_tokens = words.agg(
        count("*"), count_if(col("trained") > 0), coalesce(F.sum("trained"), lit(0))
    ).first()
    parallelism = documents.sparkSession.sparkContext.defaultParallelism
    words = words.repartition(max(parallelism, num_distinct // _WORDS_PER_TASK), "word")

    prior = piece_probabilities(vocabulary)
    trie = PieceTrie(list(prior))
    prior = np.array(list(prior.values()))
    log_probs = np.log(prior)
    for _ in range(adapt_passes):
        counts = _compute_expected_counts(words, trie, log_probs) + PRIOR_WEIGHT * prior
        log_probs = np.log(counts / counts.sum())

    word_scores = stage(_build_word_scores(words, trie, log_probs), "lattice-table")
    document_scores = sum_weights(
        texts,
        lambda text: hash_words(_tokenize(text)),
        word_scores,
        ["known", "base", "score"],
        hot_words,
    )
    n_tokens = col("n_features")
    return texts.join(document_scores, "key").select(
        "key.doc_id",
        "held_out",
        n_tokens.alias("n_tokens"),
        col("known").cast("long").alias("n_known"),
        lit(num_train_tokens).cast("long").alias("train_tokens"),
        (col("base") - n_tokens * math.log10(num_train_tokens + num_known + 1)).alias(
            "base_score"
        ),
        "score",
    )


def piece_probabilities(vocabulary: Vocabulary) -> dict[bytes, float]:
    """Return the distribution over the vocabulary's pieces, single bytes and the end token.

    If the scores only rank merges, weights are inversely proportional to rank (Zipf's law).
    """
    ranked = sorted(vocabulary.pieces.items(), key=lambda item: -item[1][1])
    weights = {
        piece.encode(): 1 / rank if vocabulary.merges else math.exp(score)
        for rank, (piece, (_, score)) in enumerate(ranked, start=1)
    }
    min_weight = min(weights.values(), default=1.0)
    weights = {bytes([byte]): min_weight for byte in range(256)} | weights
    weights = {
        piece: weight
        for piece, weight in weights.items()
        if _WORD_SEPARATOR not in piece
    }
    total = math.fsum(weights.values())
    return {piece: weight / total for piece, weight in weights.items()}


class PieceTrie:
    """A vectorised trie that finds all occurrences of all pieces in a text."""

    def __init__(self, pieces: Sequence[bytes]):
        nodes = {b"": 0}
        for piece in pieces:
            for end in range(1, len(piece) + 1):
                nodes.setdefault(piece[:end], len(nodes))
        self._steps = pd.Index([nodes[p[:-1]] << 8 | p[-1] if p else -1 for p in nodes])
        self._piece_at = np.full(len(nodes), -1)
        self._piece_at[[nodes[piece] for piece in pieces]] = np.arange(len(pieces))

    def edges(self, text: np.ndarray) -> np.ndarray:
        """Return all matches as three rows: start offsets, end offsets and piece indices.

        The text must end with a sentinel byte that does not occur in any piece.
        """
        starts = np.arange(len(text))
        nodes = np.zeros(len(text), np.int64)
        matches = []
        while len(starts):
            nodes = self._steps.get_indexer(nodes << 8 | text[starts + len(matches)])
            starts = starts[nodes > 0]
            nodes = nodes[nodes > 0]
            pieces = self._piece_at[nodes]
            match_starts = starts[pieces >= 0]
            matches.append(
                np.stack(
                    [match_starts, match_starts + len(matches) + 1, pieces[pieces >= 0]]
                )
            )
        return np.concatenate(matches, axis=1)


class Lattice:
    """A segmentation lattice that runs forward-backward on a whole batch of words at once."""

    def __init__(self, words: Sequence[bytes], trie: PieceTrie, log_probs: np.ndarray):
        prefixed_words = [word if word == END_TOKEN else b" " + word for word in words]
        node_counts = np.fromiter(map(len, prefixed_words), np.int64) + 1
        self._last = np.cumsum(node_counts) - 1
        self._first = self._last - node_counts + 1
        text = np.frombuffer(_WORD_SEPARATOR.join([*prefixed_words, b""]), np.uint8)
        self._starts, self._ends, self._pieces = trie.edges(text)
        self._words = item_row_indices(node_counts)[self._starts]
        self._weights = log_probs[self._pieces]
        self._forward = self._sweep(self._first, self._starts, self._ends)

    def log_likelihoods(self) -> np.ndarray:
        return self._forward[self._last]

    def expected_counts(self, frequencies: np.ndarray, num_pieces: int) -> np.ndarray:
        """Return the expected count of each piece, weighted by the word `frequencies`."""
        backward = self._sweep(self._last, self._ends, self._starts)
        edge_log_probs = (
            self._forward[self._starts] + self._weights + backward[self._ends]
        )
        posteriors = np.exp(edge_log_probs - self.log_likelihoods()[self._words])
        return np.bincount(
            self._pieces, posteriors * frequencies[self._words], num_pieces
        )

    def _sweep(
        self, origins: np.ndarray, sources: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Return each node's log probability, summed over all paths from its word's origin."""
        node_log_probs = np.full(self._last[-1] + 1, -np.inf)
        node_log_probs[origins] = 0.0
        depths = np.abs(sources - origins[self._words])
        order = np.argsort(
            depths.astype(np.min_scalar_type(depths.max())), kind="stable"
        )
        sources = sources[order]
        targets = targets[order]
        weights = self._weights[order]
        start = 0
        for end in np.cumsum(np.bincount(depths)).tolist():
            incoming = node_log_probs[sources[start:end]] + weights[start:end]
            node_log_probs[targets[start:end]] = np.logaddexp(
                node_log_probs[targets[start:end]], incoming
            )
            start = end
        return node_log_probs


def _tokenize(text: bytes) -> list[bytes]:
    return [*text.lower().split(), END_TOKEN]


def _tokenize_batch(texts: pa.Array) -> pa.Array:
    words = pc.ascii_split_whitespace(pc.ascii_lower(texts.view(pa.string()))).flatten()
    words = words.filter(pc.not_equal(words, "")).view(pa.binary())
    return pa.concat_arrays([words, pa.repeat(END_TOKEN, len(texts))])


def _count_tokens(texts: DataFrame) -> DataFrame:
    """Count each token in all texts (`frequency`) and in the training texts (`trained`)."""
    train_counts = count_distinct_words(texts.where(~col("held_out")), _tokenize_batch)
    held_out_counts = count_distinct_words(texts.where("held_out"), _tokenize_batch)
    return (
        train_counts.withColumn("trained", col("frequency"))
        .union(held_out_counts.withColumn("trained", lit(0)))
        .groupBy("word")
        .agg(F.sum("frequency").alias("frequency"), F.sum("trained").alias("trained"))
    )


def _compute_expected_counts(
    words: DataFrame, trie: PieceTrie, log_probs: np.ndarray
) -> np.ndarray:
    num_pieces = len(log_probs)

    def accumulate_counts(batches: Batches) -> Iterator[Columns]:
        counts = np.zeros(num_pieces)
        for chunk in split_batches(batches, "word", 2**17):
            lattice = Lattice(chunk["word"].to_pylist(), trie, log_probs)
            counts += lattice.expected_counts(chunk["trained"].to_numpy(), num_pieces)
        yield {"piece": np.flatnonzero(counts), "uses": counts[counts != 0]}

    partial_counts = map_batches(
        words.where("trained > 0"), accumulate_counts, "piece long, uses double"
    )
    totals = partial_counts.groupBy("piece").agg(F.sum("uses").alias("uses")).toArrow()
    return np.bincount(
        totals["piece"].to_numpy(), totals["uses"].to_numpy(), num_pieces
    )


def _build_word_scores(
    words: DataFrame, trie: PieceTrie, log_probs: np.ndarray
) -> DataFrame:
    def score_words(batches: Batches) -> Iterator[Columns]:
        for chunk in split_batches(batches, "word", 2**17):
            chunk_words = chunk["word"].to_pylist()
            train_counts = chunk["trained"].to_numpy()
            yield {
                "feature": hash_words(chunk_words),
                "frequency": chunk["frequency"],
                "known": (train_counts > 0).astype(float),
                "base": np.log10(train_counts + 1),
                "score": Lattice(chunk_words, trie, log_probs).log_likelihoods()
                / math.log(10),
            }

    schema = "feature long, frequency long, known double, base double, score double"
    return map_batches(words, score_words, schema)
