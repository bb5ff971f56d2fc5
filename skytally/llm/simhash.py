"""Near-duplicate detection with SimHash and multi-index hashing.

Based on Norouzi, Punjani and Fleet, "Fast search in Hamming space with multi-index hashing" (2012).
Fingerprints within Hamming distance r are within r / 2 in one of their halves. Each half is indexed
in a hash table, and a fingerprint probes the small Hamming ball around its own half. Oversized
buckets are recursively re-indexed on the remaining bits, which bounds the cost of a lookup.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import combinations, repeat

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    call_function,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    lower,
    lpad,
    min_by,
    size,
    struct,
)
from xxhash import xxh64_intdigest

from skytally.llm.components import connected_components, build_spanning_edges
from skytally.llm.corpus import (
    KEY_TYPE,
    select_with_key,
    deduplicate_by_key,
    text_bytes,
    exclude_keys,
)
from skytally.llm.execution import Batches, Columns, split_batches, map_batches, stage
from skytally.sources.scratch import materialize_lookup_table

HASH_SEED = 42

# A bucket fixes every fingerprint bit except a contiguous range that starts at bit `free_at`.
_BUCKET_KEYS = ["free_at", "fixed"]


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    bucket_size: int = 256,
) -> DataFrame:
    """Return each row's hex `fingerprint` and the smallest id in its connected component.

    Documents are connected if their fingerprints differ in at most `max_distance` bits. The search
    is exact; `bucket_size` only controls when a bucket is split. Identical fingerprints are
    searched once.

    The full text is hashed, with ASCII letters lowercased. Null, empty and blank texts have
    fingerprint zero and are matched like any other. A bit with tied votes is 0. Duplicate rows get
    the same `component_id`, which is null only if every id in the group is null.
    """
    groups = _group_near_duplicates(documents, shingle_words, max_distance, bucket_size)
    return groups.select(
        "key.doc_id",
        lower(lpad(F.hex("node"), 16, "0")).alias("fingerprint"),
        col("first.doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    bucket_size: int = 256,
) -> DataFrame:
    """Keep only the row with the smallest id in each of the `near_duplicate_groups`."""
    groups = stage(
        _group_near_duplicates(documents, shingle_words, max_distance, bucket_size),
        "simhash-groups",
    )
    is_first = col("key") == col("first")
    return deduplicate_by_key(
        exclude_keys(documents, groups.filter(~is_first)), groups.filter(is_first)
    )


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Return the signed 64-bit SimHash: the bits set in more than half of the shingle hashes."""
    words = text.lower().split()
    shifted_words = (words[offset:] for offset in range(min(shingle_words, len(words))))
    shingles = map(b" ".join, zip(*shifted_words))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 2**15):
        bits = np.unpackbits(hashes[start : start + 2**15].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).view("<i8").item()


def hamming_components(
    nodes: DataFrame, max_distance: int, bucket_size: int
) -> DataFrame:
    """Return the connected components of distinct 64-bit `node`s within `max_distance` bits."""
    if not 0 <= max_distance < 8 or bucket_size < 2:
        raise ValueError("max_distance must be from 0 to 7, and bucket_size at least 2")
    initial_columns = {
        "free_at": lit(0),
        "fixed": lit(0).cast("long"),
        "flipped": lit(0),
    }
    entries = probes = nodes.select("node").withColumns(initial_columns)
    edges = []
    for width in (32, 16, 8, 4, 2, 1):
        entries = _bucket_by_half(entries, width, [0])
        probes = _probe_halves(probes, width, max_distance)
        bucket_counts = entries.groupBy(*_BUCKET_KEYS).count()
        oversized = materialize_lookup_table(
            bucket_counts.filter(col("count") > bucket_size), "simhash-crowded"
        )
        small_buckets = entries.join(oversized, _BUCKET_KEYS, "left_anti").groupBy(
            *_BUCKET_KEYS
        )
        hash_table = stage(
            small_buckets.agg(collect_list("node").alias("members")), "simhash-table"
        )
        # Force a sort-merge join: Spark estimates the exploded probes at the size of their source
        # nodes and would broadcast them.
        edges.append(
            _verify_candidates(
                probes.join(hash_table.hint("merge"), _BUCKET_KEYS), max_distance
            )
        )
        if oversized.isEmpty():
            break
        entries = entries.join(oversized, _BUCKET_KEYS, "left_semi")
        probes = probes.join(oversized, _BUCKET_KEYS, "left_semi")
    return connected_components(stage(reduce(DataFrame.union, edges), "simhash-links"))


def _group_near_duplicates(
    documents: DataFrame, shingle_words: int, max_distance: int, bucket_size: int
) -> DataFrame:
    """Return each row's `key`, its fingerprint as `node`, and its group's `first` key."""

    def compute_fingerprints(batches: Batches) -> Iterator[Columns]:
        for chunk in split_batches(batches):
            fingerprints = [
                fingerprint(text, shingle_words) for text in chunk["text"].to_pylist()
            ]
            yield {"key": chunk["key"], "node": fingerprints}

    def min_key(key_col: str) -> Column:
        return min_by(key_col, struct(col(key_col)["doc_id"].isNull(), key_col)).alias(
            "first"
        )

    fingerprints = map_batches(
        select_with_key(documents, text_bytes()),
        compute_fingerprints,
        f"key {KEY_TYPE}, node long",
    )
    fingerprints = stage(fingerprints, "simhash-prints")
    nodes = stage(fingerprints.groupBy("node").agg(min_key("key")), "simhash-nodes")
    components = nodes.join(
        hamming_components(nodes, max_distance, bucket_size), "node", "left"
    )
    components = components.withColumn("root", coalesce("parent", "node"))
    first_keys = stage(
        components.groupBy("root").agg(min_key("first")), "simhash-firsts"
    )
    # Avoid broadcasts: these tables grow with the corpus and are far larger in memory than on disk.
    groups = (
        components.select("node", "root")
        .join(first_keys.hint("merge"), "root")
        .drop("root")
    )
    return fingerprints.join(groups.hint("merge"), "node")


def _bucket_by_half(df: DataFrame, width: int, flip_masks: list[int]) -> DataFrame:
    """Emit one row per half of the free bits and flip mask, with that half in the bucket key."""
    df = df.withColumn("half", explode(lit([0, 1])))
    df = df.withColumn("flip", explode(lit(np.array(flip_masks, np.int64))))
    half_offset = col("free_at") + col("half") * width
    half_bits = call_function(
        "shiftrightunsigned", col("node"), half_offset
    ).bitwiseAND(2**width - 1)
    segment = call_function("shiftleft", half_bits.bitwiseXOR(col("flip")), half_offset)
    return df.withColumns(
        {
            "fixed": col("fixed").bitwiseOR(segment),
            "free_at": col("free_at") + (1 - col("half")) * width,
            "rises": half_bits.bitwiseXOR(col("flip")) >= half_bits,
        }
    )


def _probe_halves(probes: DataFrame, width: int, max_distance: int) -> DataFrame:
    """Expand each probe to the buckets that could contain a match.

    With r bit flips remaining, a match is within r / 2 bits in one half, or fewer in the other.
    Two fingerprints that agree so far would find each other, so only the lower one probes.
    """
    flip_masks = [
        sum(1 << bit for bit in bits)
        for radius in range(max_distance // 2 + 1)
        for bits in combinations(range(width), radius)
    ]
    used_flips = col("flipped")
    new_flips = bit_count("flip")
    return (
        _bucket_by_half(probes, width, flip_masks)
        .filter(2 * new_flips + col("half") <= max_distance - used_flips)
        .filter((used_flips > 0) | col("rises"))
        .withColumn("flipped", used_flips + new_flips)
    )


def _verify_candidates(candidates: DataFrame, max_distance: int) -> DataFrame:
    def is_within_distance(member: Column) -> Column:
        return bit_count(member.bitwiseXOR(col("node"))).between(1, max_distance)

    verified = candidates.withColumn(
        "neighbours", F.filter("members", is_within_distance)
    )
    return build_spanning_edges(verified.filter(size("neighbours") > 0))
