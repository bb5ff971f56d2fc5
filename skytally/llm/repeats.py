"""Exact substring deduplication: find and remove long repeated passages with sharded suffix arrays.

A *window* is a substring of the minimum length that counts as a repeat. Its *anchor* (minimizer) is
the smallest hash of its shorter substrings, so equal windows have equal anchors. Consecutive windows
usually share an anchor and form a *segment*. Segments are partitioned by anchor, and each shard's
suffix array identifies exactly which of its windows repeat. Three optimizations keep shards small:

- an anchor that occurs once cannot be part of a repeat, so its text is never shuffled;
- identical segments are deduplicated before the shuffle and carry a count of their copies;
- a skewed anchor is salted across several shards. Each shard emits its distinct windows, which
  are repartitioned by longer anchors, and finally by whole windows.
"""

from collections.abc import Iterator, Sequence
from hashlib import blake2b
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_prepend,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    inline,
    length,
    lit,
    pmod,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from skytally.llm.corpus import (
    KEY_TYPE,
    count_words,
    select_with_key,
    row_key,
    text_bytes,
)
from skytally.llm.execution import (
    Batches,
    Columns,
    split_batches,
    map_batches,
    item_row_indices,
    stage,
)
from skytally.llm.suffix_array import SuffixArrayShard
from skytally.sources.scratch import materialize_lookup_table

# Batch sizes, in windows, for hashing and for suffix sorting.
_WINDOWS_PER_HASH_BATCH = 2**18
_WINDOWS_PER_SHARD = 2**16

# An odd multiplier with well-mixed bits: 2**64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Prose rarely averages fewer bytes per word than this over a passage, including whitespace.
_WORD_STRIDE = 5

_IS_WORD_BYTE = np.array([not bytes([byte]).isspace() for byte in range(256)])

_SEGMENT_TYPE = (
    "struct<anchor: bigint, recurs: boolean, digest: binary, start: int, end: int>"
)
_RANGE_TYPE = "struct<digest: binary, from: int, to: int, text: binary>"


def find_repeated_spans(
    documents: DataFrame,
    min_bytes: int = 400,
    crowd: int = 128,
    min_words: int | None = None,
) -> DataFrame:
    """Return the byte `spans` covered by repeated windows, for each `key` that has any.

    A window of `min_bytes` UTF-8 bytes is repeated if it also occurs at any other position, in the
    same text or another. All occurrences count, including overlapping ones. Spans are maximal,
    sorted, half-open ranges [`start`, `end`). `crowd` is the salting threshold: the approximate
    maximum number of segments per anchor in one shard. It does not affect the result.

    If `min_words` is set, the spans also cover every shorter repeat of that many words. Wherever
    they fit in fewer than `min_bytes` bytes, a second search uses the smallest window that can
    hold them.

    Null, empty and short texts have no windows. Texts are never truncated, and windows never cross
    document boundaries. Duplicate rows count as repeats of each other.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    if min_words is not None and min_words < 1:
        raise ValueError("min_words must be positive")
    texts = select_with_key(
        documents, text_bytes(), lit(1).cast("long").alias("copies")
    )
    ranges = _find_repeated_ranges(texts, min_bytes, _anchor_lengths(min_bytes), crowd)
    if min_words is not None:
        ranges = _add_short_repeats(ranges, texts, min_words, min_bytes - 1, crowd)
    ranges = ranges.distinct()

    window_spec = Window.partitionBy("key").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    spans = (
        ranges.withColumn("opens", col("start") > prev_max_end)
        .withColumn("span", count_if("opens").over(window_spec))
        .groupBy("key", "span")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy("key")
        .agg(sort_array(collect_list(struct("start", "end"))).alias("spans"))
    )
    return materialize_lookup_table(spans, "repeat-spans")


def split_on_repeats(
    documents: DataFrame,
    min_bytes: int = 400,
    crowd: int = 128,
    passage_words: int | None = None,
) -> DataFrame:
    """Return one row per input row with `n_bytes`, repeated `spans` and the remaining `kept` bytes.

    A repeat of many words may still be shorter than `min_bytes`. If `passage_words` is set, a second
    search adds `passages`: spans of repeated text with at least that many whole or partial words.
    They cover every repeat of that many words regardless of byte length, and adjacent repeats are
    merged into one span. They do not affect `kept`.
    """
    texts = select_with_key(documents, text_bytes())
    search_docs = documents
    extra_cols = []
    if passage_words is not None:
        window_size = min(min_bytes, max(1, _WORD_STRIDE * (passage_words - 1)))
        passage_spans = find_repeated_spans(
            documents, window_size, crowd, passage_words
        )
        texts = texts.join(
            passage_spans.withColumnRenamed("spans", "passages"), "key", "left"
        )
        passages = _filter_spans_by_word_count(
            col("text"), coalesce("passages", array()), passage_words
        )
        extra_cols.append(passages.alias("passages"))
        # A repeated window consists of shorter repeated ones, so only these documents can have one.
        candidates = documents.join(
            passage_spans, row_key(documents) == passage_spans["key"], "left_semi"
        )
        search_docs = stage(candidates.select("doc_id", "text"), "repeat-holders")
    joined = texts.join(
        find_repeated_spans(search_docs, min_bytes, crowd), "key", "left"
    )
    spans = coalesce("spans", array())
    parts = _slices_between_spans(col("text"), spans).cast("array<string>")
    return joined.select(
        "key.doc_id",
        length("text").cast("long").alias("n_bytes"),
        spans.alias("spans"),
        concat_ws("", parts).cast("binary").alias("kept"),
        *extra_cols,
    )


def remove_spans(
    documents: DataFrame, spans: DataFrame, spare: tuple[int, int] = (0, 0)
) -> DataFrame:
    """Remove the output of `find_repeated_spans` from each `text`, keeping all rows and columns.

    `spare` is a (max words, max bytes) pair; spans within both limits are left in place. A partially
    removed character is dropped entirely, so texts remain valid UTF-8. A null text stays null.
    """
    max_words, max_bytes = spare

    def strip_spans(text: bytes, doc_spans: list[dict]) -> bytes:
        parts, cursor = [], 0
        for span in doc_spans:
            passage = text[span["start"] : span["end"]]
            if len(passage) > max_bytes or len(passage.split()) > max_words:
                parts.append(text[cursor : span["start"]])
                cursor = span["end"]
        parts.append(text[cursor:])
        return "".join(part.decode(errors="ignore") for part in parts).encode()

    @arrow_udf("binary")
    def strip_spans_udf(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        pairs = zip(texts, span_lists.to_pylist())
        return pa.array(
            [
                doc_spans and strip_spans(text.as_py(), doc_spans)
                for text, doc_spans in pairs
            ],
            pa.binary(),
        )

    text = documents["text"]
    spans_col = spans["spans"]
    stripped = strip_spans_udf(
        when(spans_col.isNotNull(), text.cast("binary")), spans_col
    ).cast("string")
    row = struct(documents["*"]).withField("text", coalesce(stripped, text))
    joined = documents.join(spans, row_key(documents) == spans["key"], "left")
    return joined.select(row.alias("row")).select("row.*")


def _anchor_lengths(window_size: int) -> list[int]:
    return sorted(
        {max(1, window_size // 4), window_size - window_size // 16, window_size}
    )


def _add_short_repeats(
    ranges: DataFrame, texts: DataFrame, min_words: int, max_bytes: int, crowd: int
) -> DataFrame:
    """Add ranges covering the repeats of at least `min_words` words in at most `max_bytes` bytes.

    Every occurrence of such a repeat lies within a word-dense range, so only those are searched.
    """

    def extract_dense_ranges(batches: Batches) -> Iterator[Columns]:
        for chunk in split_batches(batches):
            ranges_per_doc = [
                _find_dense_ranges(text, min_words, max_bytes)
                for text in chunk["text"].to_pylist()
            ]
            rows = chunk.select(["key", "copies"]).take(
                item_row_indices(map(len, ranges_per_doc))
            )
            dense_ranges = [
                dense_range
                for doc_ranges in ranges_per_doc
                for dense_range in doc_ranges
            ]
            yield {
                "owner": rows["key"],
                "copies": rows["copies"],
                "stretch": dense_ranges,
            }

    schema = f"owner {KEY_TYPE}, copies long, stretch struct<from: int, text: binary>"
    dense_texts = stage(
        map_batches(texts, extract_dense_ranges, schema), "repeat-dense"
    ).select(struct("owner", "stretch.from").alias("key"), "stretch.text", "copies")
    if dense_texts.isEmpty():
        return ranges
    window_size = 2 * min_words - 1
    offset = col("key.from")
    short_ranges = _find_repeated_ranges(
        dense_texts, window_size, _anchor_lengths(window_size), crowd
    )
    return ranges.union(
        short_ranges.select(
            "key.owner", offset + short_ranges.start, offset + short_ranges.end
        )
    )


def _find_dense_ranges(
    text: bytes, min_words: int, max_bytes: int
) -> list[tuple[int, bytes]]:
    """Return (start, bytes) for each range covered by `max_bytes`-byte windows of `min_words` words."""
    in_word = _IS_WORD_BYTE.take(np.frombuffer(b" " + text + b" ", np.uint8))
    starts, ends = np.flatnonzero(in_word[1:] != in_word[:-1]).reshape(-1, 2).T
    # A window may include as little as one byte of its first word and of its last.
    min_ends = starts[min_words - 1 :] + 1
    max_starts = ends[: len(min_ends)] - 1
    fits = min_ends - max_starts <= max_bytes
    if not fits.any():
        return []
    lows = np.maximum(min_ends[fits] - max_bytes, 0)
    highs = max_starts[fits] + max_bytes
    has_gap = lows[1:] > highs[:-1]
    bounds = zip(
        lows[np.append(True, has_gap)].tolist(),
        highs[np.append(has_gap, True)].tolist(),
    )
    return [(low, text[low:high]) for low, high in bounds]


def _find_repeated_ranges(
    texts: DataFrame, window_size: int, anchor_lengths: Sequence[int], crowd: int
) -> DataFrame:
    """Return (`key`, `start`, `end`) rows that together cover the repeated windows of `texts`."""
    anchor_length, *remaining_lengths = anchor_lengths
    segments = stage(
        _build_segments(texts, window_size, anchor_length), "repeat-segments"
    )
    occurrences = F.sum(col("copies") + col("recurs").cast("int")).alias("occurrences")
    num_salts = ceil(count("*") / crowd) if remaining_lengths else lit(1)
    anchors = segments.groupBy("anchor").agg(occurrences, num_salts.alias("parts"))
    anchors = materialize_lookup_table(
        anchors.filter("occurrences > 1").drop("occurrences"), "repeat-anchors"
    )
    candidates = stage(segments.join(anchors, "anchor"), "repeat-suspects")

    salt = when(col("parts") > 1, pmod(xxhash64("digest"), "parts")).alias("salt")
    deduped = candidates.groupBy("anchor", salt, "digest").agg(
        F.sum("copies").alias("copies"),
        F.min(struct("key", "start", "end")).alias("place"),
    )
    shard_results = _sort_shard_suffixes(
        _attach_segment_text(texts, deduped.select("*", "place.*")), window_size
    )
    shard_results = stage(shard_results, "repeat-found")

    repeats = shard_results.filter("text IS NULL").select("digest", "from", "to")
    unresolved = shard_results.filter("text IS NOT NULL").select(
        struct("digest", "from").alias("key"),
        "text",
        lit(1).cast("long").alias("copies"),
    )
    if remaining_lengths and not unresolved.isEmpty():
        cross_shard = _find_repeated_ranges(
            unresolved, window_size, remaining_lengths, crowd
        )
        offset = col("key.from")
        repeats = repeats.union(
            cross_shard.select(
                "key.digest", offset + cross_shard.start, offset + cross_shard.end
            )
        )
    return candidates.join(repeats, "digest").select(
        "key",
        (col("start") + col("from")).alias("start"),
        (col("start") + col("to")).alias("end"),
    )


def _build_segments(
    texts: DataFrame, window_size: int, anchor_length: int
) -> DataFrame:
    def extract_segments(batches: Batches) -> Iterator[Columns]:
        for chunk in split_batches(batches):
            segments_per_doc = [
                list(_segment_text(text, window_size, anchor_length))
                for text in chunk["text"].to_pylist()
            ]
            rows = chunk.select(["key", "copies"]).take(
                item_row_indices(map(len, segments_per_doc))
            )
            segments = [
                segment for doc_segments in segments_per_doc for segment in doc_segments
            ]
            yield {"key": rows["key"], "copies": rows["copies"], "segment": segments}

    key_type = texts.schema["key"].dataType.simpleString()
    schema = f"key {key_type}, copies long, segment {_SEGMENT_TYPE}"
    return map_batches(texts, extract_segments, schema).select(
        "key", "copies", "segment.*"
    )


def _segment_text(text: bytes, window_size: int, anchor_length: int) -> Iterator[tuple]:
    """Group a text's windows into segments, flagging those whose anchor recurs within them."""
    hashes_per_window = window_size - anchor_length + 1
    for offset in range(0, len(text) - window_size + 1, _WINDOWS_PER_HASH_BATCH):
        chunk = text[offset : offset + _WINDOWS_PER_HASH_BATCH + window_size - 1]
        hashes = _rolling_reduce(
            np.frombuffer(chunk, np.uint8).astype(np.uint64),
            anchor_length,
            _combine_hashes,
        )
        anchors = _rolling_reduce(hashes, hashes_per_window, np.minimum)
        same_anchor = anchors[1:] == anchors[:-1]
        run_starts = np.flatnonzero(np.append(True, ~same_anchor))
        # If the minimum is unchanged after the anchor slides out of the window, it occurs again.
        anchor_recurs = np.append(
            same_anchor & (hashes[: len(same_anchor)] == anchors[:-1]), False
        )
        runs = zip(
            run_starts.tolist(),
            [*run_starts[1:].tolist(), len(anchors)],
            anchors[run_starts].view(np.int64).tolist(),
            np.logical_or.reduceat(anchor_recurs, run_starts).tolist(),
        )
        for run_start, run_end, anchor, recurs in runs:
            for start in range(run_start, run_end, hashes_per_window):
                end = min(start + hashes_per_window, run_end) + window_size - 1
                digest = blake2b(chunk[start:end], digest_size=16).digest()
                yield anchor, recurs, digest, offset + start, offset + end


def _rolling_reduce(values: np.ndarray, width: int, combine) -> np.ndarray:
    """Reduce every sliding window of `width` values, doubling the covered length at each step."""
    covered = 1
    while step := min(covered, width - covered):
        values = combine(values[:-step], values[step:])
        covered += step
    return values


def _combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left * _HASH_MULTIPLIER + right ^ left >> np.uint64(29)) * _HASH_MULTIPLIER


def _attach_segment_text(texts: DataFrame, segments: DataFrame) -> DataFrame:
    """Join segments to their source texts and extract each segment's `text`."""
    passthrough_cols = ("anchor", "salt", "digest", "copies")
    segment_struct = struct(*passthrough_cols, "start", "end")
    segments_by_key = segments.groupBy("key").agg(
        collect_list(segment_struct).alias("wanted")
    )

    def attach_text(segment: Column) -> Column:
        text = _slice_text(col("text"), segment["start"], segment["end"]).alias("text")
        return struct(*(segment[name].alias(name) for name in passthrough_cols), text)

    return texts.join(segments_by_key, "key").select(
        inline(transform("wanted", attach_text))
    )


def _sort_shard_suffixes(segments: DataFrame, window_size: int) -> DataFrame:
    """Build suffix arrays for a few anchors at a time, using one copy of each distinct segment.

    Output rows with null `text` are repeated ranges of a segment. Rows with `text` are ranges from
    salted shards that still need to be compared across shards in the next pass.
    """

    def search_shard(rows: list[tuple]) -> Iterator[Columns]:
        _, salts, digests, copies, texts = zip(*rows)
        shard = SuffixArrayShard(texts, window_size)
        repeats = [
            (idx, start, end)
            for idx, start, end in zip(*shard.repeated())
            if copies[idx] == 1
        ]
        repeats += [
            (idx, 0, len(text)) for idx, text in enumerate(texts) if copies[idx] > 1
        ]
        yield {
            "range": [(digests[idx], start, end, None) for idx, start, end in repeats]
        }
        if salted := {idx for idx, salt in enumerate(salts) if salt is not None}:
            distinct_ranges = [
                (idx, start, end)
                for idx, start, end in zip(*shard.distinct())
                if idx in salted
            ]
            yield {
                "range": [
                    (digests[idx], i, j, texts[idx][i:j])
                    for idx, i, j in distinct_ranges
                ]
            }

    def process_partition(batches: Batches) -> Iterator[Columns]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        shard_rows, num_windows = [], 0
        for _, group in groupby(rows, key=lambda row: row[:2]):
            # Duplicate document rows emit the same segments, and `copies` already counts them all.
            by_digest = {row[2]: row for row in group}
            shard_rows += by_digest.values()
            num_windows += sum(
                len(text) - window_size + 1 for *_, text in by_digest.values()
            )
            if num_windows >= _WINDOWS_PER_SHARD:
                yield from search_shard(shard_rows)
                shard_rows, num_windows = [], 0
        if shard_rows:
            yield from search_shard(shard_rows)

    partitioned = segments.repartition("anchor", "salt").sortWithinPartitions(
        "anchor", "salt"
    )
    return map_batches(partitioned, process_partition, f"range {_RANGE_TYPE}").select(
        "range.*"
    )


def _slices_between_spans(text: Column, spans: Column) -> Column:
    starts = array_prepend(spans["end"], 0)
    ends = array_append(spans["start"], length(text))
    return zip_with(starts, ends, lambda start, end: _slice_text(text, start, end))


def _filter_spans_by_word_count(text: Column, spans: Column, min_words: int) -> Column:
    def has_min_words(span: Column) -> Column:
        return (
            count_words(_slice_text(text, span["start"], span["end"]).cast("string"))
            >= min_words
        )

    return F.filter(spans, has_min_words)


def _slice_text(text: Column, start: Column, end: Column) -> Column:
    return text.substr(start + 1, end - start)
