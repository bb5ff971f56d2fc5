"""SentencePiece encoding and decoding of documents.

Texts are split into words at boundaries that no piece can cross. Each distinct word in the corpus
is encoded once with the relational lattice, and each text is then assembled from its words' ids.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    arrow_udf,
    col,
    collect_set,
    make_valid_utf8,
    posexplode,
    sort_array,
    struct,
)

from skytally.llm.corpus import KEY_TYPE, select_with_key, replace_key_with_doc_id
from skytally.llm.execution import (
    Batches,
    Columns,
    split_batches,
    map_batches,
    most_frequent_condition,
    stage,
)
from skytally.llm.piece_lattice import SafeSplitFinder, encode_words
from skytally.llm.vocabulary import SPACE_MARK, Vocabulary
from skytally.llm.word_counts import HASH_CHUNK_BYTES, count_distinct_words


def encode(
    documents: DataFrame,
    vocabulary: Vocabulary,
    common_words: int = 2**19,
    longest_run: int = 256,
) -> DataFrame:
    """Return one row per input row with its piece `ids` and whether they `round_trip` to the text.

    The ids of about `common_words` frequent words are broadcast. The remaining words use a shuffle
    join, which then has no hot keys; the result is the same either way.

    A null text has null ids and an empty text has an empty array. Duplicate rows are preserved.
    Unknown characters fall back to bytes. Ties go to the leftmost merge, or to the unigram path
    with the longest final piece. Texts are never truncated. The lattice fold is quadratic in word
    length, so an unbroken run of letters, symbols or spaces is split into chunks of about
    `longest_run` bytes. Splits fall on piece boundaries, so they do not change the ids.
    """
    splitter = _WordSplitter(vocabulary, longest_run)
    texts = select_with_key(
        documents, make_valid_utf8("text").cast("binary").alias("text")
    )
    words = count_distinct_words(texts, lambda chunk: splitter.split(chunk).values)
    words = stage(words.withColumn("word", col("word").cast("string")), "piece-words")
    lexicon = encode_words(words, vocabulary).withColumn(
        "word", col("word").cast("binary")
    )

    is_common = most_frequent_condition(lexicon, "word", common_words)
    common_lexicon = (
        lexicon.filter(is_common).select("word", "ids").toArrow().combine_chunks()
    )
    common_lexicon = documents.sparkSession.sparkContext.broadcast(common_lexicon)
    rare_ids = (
        _extract_rare_words(texts, splitter, common_lexicon)
        .join(lexicon.filter(~is_common), "word")
        .groupBy("key")
        .agg(sort_array(collect_set(struct("place", "ids")))["ids"].alias("rare"))
    )
    joined = _compress_texts(texts).join(stage(rare_ids, "piece-rare"), "key", "left")
    return replace_key_with_doc_id(
        _assemble_token_ids(joined, splitter, common_lexicon, vocabulary.spellings())
    )


def decode(ids: Column, vocabulary: Vocabulary) -> Column:
    """Decode arrays of piece ids to text, returning null for a null array.

    The result equals the original text, except that the model treats "▁" as a space. Null,
    control and unknown ids are skipped, and invalid UTF-8 bytes become U+FFFD.
    """
    piece_bytes = vocabulary.spellings()

    @arrow_udf("binary")
    def decode_ids(id_lists: pa.Array) -> pa.Array:
        return _decode_pieces(id_lists, piece_bytes)

    return make_valid_utf8(decode_ids(ids.cast("array<int>")).cast("string"))


def _decode_pieces(id_lists: pa.ListArray, piece_bytes: list[bytes]) -> pa.Array:
    """Concatenate each list's pieces and strip the leading space that the model adds."""
    empty_id = len(piece_bytes)
    ids = id_lists.flatten().fill_null(empty_id).to_numpy()
    pieces = pa.array([*piece_bytes, b""]).take(
        np.where((ids < 0) | (ids > empty_id), empty_id, ids)
    )
    offsets = pc.subtract(id_lists.offsets, id_lists.offsets[0])
    texts = pc.binary_join(
        pa.ListArray.from_arrays(offsets, pieces, mask=id_lists.is_null()), b""
    )
    return pc.if_else(
        pc.starts_with(texts, " "), pc.binary_replace_slice(texts, 0, 1, b""), texts
    )


class _WordSplitter:
    """Normalises texts for the model and splits them into independently encodable words."""

    def __init__(self, vocabulary: Vocabulary, longest_run: int):
        self._is_boundary = vocabulary.boundaries().ravel()
        self._safe_cuts = SafeSplitFinder(vocabulary)
        self._longest_run = longest_run

    def split(self, texts: pa.Array) -> pa.ListArray:
        space_mark = SPACE_MARK.encode()
        normalised = [
            b" " + text.replace(space_mark, b" ") if text else b""
            for text in texts.to_pylist()
        ]
        text_starts = np.cumsum([0, *map(len, normalised)])
        text_buffer = np.frombuffer(b"".join(normalised), np.uint8)
        is_split = np.zeros(len(text_buffer) + 1, bool)
        is_split[1:-1] = self._is_boundary[
            text_buffer[:-1].astype(np.uint16) << 8 | text_buffer[1:]
        ]
        is_split[text_starts] = True

        offsets = np.flatnonzero(is_split)
        for run_idx in np.flatnonzero(np.diff(offsets) > self._longest_run):
            word = (
                text_buffer[offsets[run_idx] : offsets[run_idx + 1]].tobytes().decode()
            )
            is_split[
                offsets[run_idx] + self._safe_cuts.offsets(word, self._longest_run)
            ] = True

        offsets = np.flatnonzero(is_split).astype(np.int32)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(text_buffer)]
        words = pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
        return pa.ListArray.from_arrays(
            np.searchsorted(offsets, text_starts.astype(np.int32)), words
        )


def _extract_rare_words(
    texts: DataFrame, splitter: _WordSplitter, common_lexicon: Broadcast
) -> DataFrame:
    """Return one row per rare `word`, with its position among the text's rare words as `place`."""

    def filter_rare_words(batches: Batches) -> Iterator[Columns]:
        for chunk in split_batches(batches, size=HASH_CHUNK_BYTES):
            words = splitter.split(chunk["text"])
            rare_indices = pc.indices_nonzero(
                pc.invert(pc.is_in(words.values, common_lexicon.value["word"]))
            )
            offsets = np.searchsorted(rare_indices.to_numpy(), words.offsets.to_numpy())
            rare_words = pa.ListArray.from_arrays(
                offsets, words.values.take(rare_indices)
            )
            yield {"key": chunk["key"], "words": rare_words}

    rare_words = map_batches(
        texts, filter_rare_words, f"key {KEY_TYPE}, words array<binary>"
    )
    return rare_words.select("key", posexplode("words").alias("place", "word"))


def _compress_texts(texts: DataFrame) -> DataFrame:
    """Compress texts before the rare-word shuffle join, as Spark's codec barely shrinks prose."""

    def compress_batches(batches: Batches) -> Iterator[Columns]:
        compress = zstandard.ZstdCompressor(level=1).compress
        for chunk in split_batches(batches):
            compressed = [text and compress(text) for text in chunk["text"].to_pylist()]
            yield {
                "key": chunk["key"],
                "text": compressed,
                "n_bytes": pc.binary_length(chunk["text"]),
            }

    return map_batches(
        texts, compress_batches, f"key {KEY_TYPE}, text binary, n_bytes int"
    )


def _assemble_token_ids(
    joined: DataFrame,
    splitter: _WordSplitter,
    common_lexicon: Broadcast,
    piece_bytes: list[bytes],
) -> DataFrame:
    """Concatenate the ids of each text's words, consuming the joined rare-word ids in order."""

    def assemble_batches(batches: Batches) -> Iterator[Columns]:
        common_ids = common_lexicon.value["ids"].combine_chunks()
        decompress = zstandard.ZstdDecompressor().decompress
        for chunk in split_batches(batches, "n_bytes", HASH_CHUNK_BYTES):
            texts = [
                compressed and decompress(compressed)
                for compressed in chunk["text"].to_pylist()
            ]
            texts = pa.array(texts, pa.binary())
            words = splitter.split(texts)
            indices = (
                pc.index_in(words.values, common_lexicon.value["word"])
                .fill_null(-1)
                .to_numpy()
                .copy()
            )
            rare_ids = chunk["rare"].flatten().cast(common_ids.type)
            indices[indices < 0] = len(common_ids) + np.arange(len(rare_ids))
            ids_per_word = pa.concat_arrays([common_ids, rare_ids]).take(indices)
            offsets = ids_per_word.offsets.take(words.offsets)
            ids = pa.ListArray.from_arrays(
                offsets, ids_per_word.values, mask=texts.is_null()
            )
            round_trips = pc.equal(_decode_pieces(ids, piece_bytes), texts).fill_null(
                True
            )
            yield {"key": chunk["key"], "ids": ids, "round_trip": round_trips}

    assembled = map_batches(
        joined, assemble_batches, f"key {KEY_TYPE}, ids array<int>, round_trip boolean"
    )
    return assembled.withColumn("n_tokens", array_size("ids"))
