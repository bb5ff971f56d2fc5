"""Sum feature weights per document using a weight table of arbitrary size."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, coalesce, col, count, expr, xxhash64
from xxhash import xxh3_64_intdigest

from skytally.llm.corpus import KEY_TYPE
from skytally.llm.execution import (
    Batches,
    Columns,
    split_batches,
    map_batches,
    most_frequent_condition,
    item_row_indices,
)

# An 8 MB Bloom filter. A feature's low bits select a word; three higher fields each select a bit.
_BLOOM_FILTER_WORDS = 2**20
_BLOOM_FILTER_SHIFTS = (32, 40, 48)


def hash_words(words: Sequence[bytes]) -> np.ndarray:
    """Hash each word to a 64-bit feature."""
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words)).view(
        np.int64
    )


def sum_weights(
    texts: DataFrame,
    extract_features: Callable[[bytes], np.ndarray],
    weight_table: DataFrame,
    weight_cols: Sequence[str],
    num_hot_features: int,
) -> DataFrame:
    """Return the `n_features` of `text` and the sum of each of `weight_cols` per distinct `key`.

    `weight_table` has one row per 64-bit `feature`, with its `frequency`; missing features have zero
    weight. It is partitioned by feature for a shuffle join. Its `num_hot_features` most frequent
    rows would skew that join, so they are broadcast instead. A fixed-size Bloom filter drops most
    missing features before the shuffle. Neither optimization affects the sums.
    """
    is_hot = most_frequent_condition(weight_table, "feature", num_hot_features)
    hot_table = weight_table.where(is_hot).select("feature", *weight_cols).toArrow()
    cold_table = weight_table.where(~is_hot).select("feature", *weight_cols)
    broadcast_lookup = texts.sparkSession.sparkContext.broadcast(
        (
            _build_bloom_filter(cold_table),
            *(column.to_numpy() for column in hot_table.columns),
        )
    )

    def look_up_features(batches: Batches) -> Iterator[Columns]:
        """Yield a row of hot-feature sums per text, and a lookup row per possible cold feature."""
        bloom, hot_keys, *hot_weights = broadcast_lookup.value
        hot_index = pd.Index(hot_keys)
        for chunk in split_batches(batches):
            doc_features = [
                extract_features(text) for text in chunk["text"].to_pylist()
            ]
            features, row_ids = np.concatenate(doc_features), item_row_indices(
                map(len, doc_features)
            )
            positions = hot_index.get_indexer(features)
            is_hit = positions >= 0
            sums = [
                np.bincount(row_ids[is_hit], w[positions[is_hit]], len(chunk))
                for w in hot_weights
            ]
            yield {
                "key": chunk["key"],
                "feature": pa.nulls(len(chunk)),
                "sums": np.column_stack([list(map(len, doc_features)), *sums]).tolist(),
            }
            cold_indices = np.flatnonzero(~is_hit)
            cold_indices = cold_indices[_might_contain(bloom, features[cold_indices])]
            keys = chunk["key"].take(row_ids[cold_indices])
            yield {
                "key": keys,
                "feature": features[cold_indices],
                "sums": pa.nulls(len(cold_indices)),
            }

    schema = f"key {KEY_TYPE}, feature long, sums array<double>"
    lookups = map_batches(texts.select("key", "text"), look_up_features, schema)
    # Rows of sums need no lookup. Give them a hashed join key to avoid skew on null.
    lookups = lookups.withColumn("feature", coalesce("feature", xxhash64("key")))
    sums, num_copies = col("sums"), count("sums")
    totals = [
        (F.sum(coalesce(sums[i], name)) / num_copies).alias(name)
        for i, name in enumerate(weight_cols, start=1)
    ]
    joined = lookups.join(cold_table, "feature", "left")
    return joined.groupBy("key").agg(
        F.max(sums[0]).cast("long").alias("n_features"), *totals
    )


def _build_bloom_filter(table: DataFrame) -> np.ndarray:
    mask_expr = " | ".join(
        f"shiftleft(1L, int(shiftright(feature, {s}) & 63))"
        for s in _BLOOM_FILTER_SHIFTS
    )
    word_index = col("feature").bitwiseAND(_BLOOM_FILTER_WORDS - 1).alias("place")
    words = (
        table.groupBy(word_index).agg(bit_or(expr(mask_expr)).alias("bits")).toArrow()
    )
    bloom = np.zeros(_BLOOM_FILTER_WORDS, np.int64)
    bloom[words["place"].to_numpy()] = words["bits"].to_numpy()
    return bloom


def _might_contain(bloom: np.ndarray, features: np.ndarray) -> np.ndarray:
    mask = np.bitwise_or.reduce(
        [1 << (features >> shift & 63) for shift in _BLOOM_FILTER_SHIFTS]
    )
    return bloom[features & _BLOOM_FILTER_WORDS - 1] & mask == mask
