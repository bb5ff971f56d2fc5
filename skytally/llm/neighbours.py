"""Approximate maximum inner product search, calibrated to a target recall."""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    collect_list,
    count,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from skytally.llm.execution import (
    Batches,
    Columns,
    map_batches,
    item_row_indices,
    stage,
)
from skytally.llm.kmeans_tree import KMeansTree
from skytally.sources.scratch import materialize_lookup_table

_RESULT_SCHEMA = "query_id long, vec_id long, score double, leaf int"

# Lower bound on the target number of sampled vectors per leaf, regardless of table size.
_MIN_LEAF_SAMPLES = 8


@dataclass(frozen=True)
class TreeIndex:
    """A k-means tree, the valid vectors with their `leaf`, and the row count of each tree node."""

    tree: KMeansTree
    rows: DataFrame
    leaf_rows: np.ndarray
    dimensions: int


@dataclass(frozen=True)
class Calibration:
    """The number of leaves to visit per query and the recall measured against brute force."""

    visits: int
    recall: float


def build_index(
    vectors: DataFrame,
    branching: int = 32,
    leaf_size: int = 64,
    sample_values: int = 2**22,
) -> TreeIndex:
    """Index every valid `embedding` with a tree fitted to at most `sample_values` components.

    A row is dropped if its `vec_id` is null, or its vector is null, is all zeros, has a null or
    non-finite component, or differs from the most common length. Rows are deduplicated by id,
    keeping the smallest vector. The tree depends only on the rows, not on their partitioning.
    """
    valid_vectors = stage(_filter_valid_vectors(vectors), "vectors")
    length_counts = valid_vectors.groupBy(size("embedding").alias("length")).count()
    dimensions, num_rows = length_counts.orderBy(desc("count"), "length").first() or (
        1,
        0,
    )
    valid_vectors = valid_vectors.filter(size("embedding") == dimensions)

    sample = _to_matrix(
        _sample_by_hash(valid_vectors, num_rows, max(1, sample_values // dimensions)),
        dimensions,
    )
    sample_leaf_size = max(
        leaf_size * len(sample) / max(num_rows, 1), _MIN_LEAF_SAMPLES
    )
    tree = KMeansTree(sample, branching, sample_leaf_size)

    def assign_leaves(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            leaves = tree.leaves_of(_to_matrix(batch, dimensions))
            yield {
                "vec_id": batch["vec_id"],
                "embedding": batch["embedding"],
                "leaf": leaves,
            }

    rows = map_batches(
        valid_vectors, assign_leaves, f"{valid_vectors.schema.toDDL()}, leaf int"
    )
    rows = stage(rows, "vector-index")
    leaves, counts = map(np.asarray, rows.groupBy("leaf").count().toArrow().columns)
    leaf_counts = np.bincount(leaves, counts, tree.size).astype(np.int64)
    return TreeIndex(tree, rows, leaf_counts, dimensions)


def calibrate(
    index: TreeIndex,
    queries: DataFrame,
    k: int,
    recall: float = 0.95,
    sample_size: int = 512,
) -> Calibration:
    """Increase the number of visited leaves until a query sample reaches the target `recall`."""
    tree, dimensions = index.tree, index.dimensions
    queries = _filter_valid_vectors(queries).filter(size("embedding") == dimensions)
    sample = _sample_by_hash(queries, queries.count(), sample_size)
    query_ids = sample["vec_id"].to_numpy()
    query_vectors = _to_matrix(sample, dimensions)

    def search_brute_force(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            yield _select_top_k(
                query_ids,
                query_vectors,
                batch,
                query_vectors @ _to_matrix(batch, dimensions).T,
                k,
            )

    ground_truth = _rank_top_k(
        map_batches(index.rows, search_brute_force, _RESULT_SCHEMA), k
    )
    true_leaves = dict(
        ground_truth.groupBy("query_id").agg(collect_list("leaf")).collect()
    )
    required_visits = []
    for query_id, query_vector in zip(query_ids.tolist(), query_vectors):
        ranked_leaves = (
            leaf for leaf in tree.best_bins(query_vector) if index.leaf_rows[leaf]
        )
        rank_by_leaf = {leaf: rank for rank, leaf in enumerate(ranked_leaves, start=1)}
        required_visits += [
            rank_by_leaf[leaf] for leaf in true_leaves.get(query_id, [])
        ]

    required_visits = np.array(required_visits or [1])
    visits = 1
    while (measured_recall := float(np.mean(required_visits <= visits))) < min(
        recall, 1.0
    ):
        visits = math.ceil(1.1 * visits)
    return Calibration(visits, measured_recall)


def search(
    index: TreeIndex,
    queries: DataFrame,
    k: int,
    visits: int,
    shard_rows: int = 8192,
    block_queries: int = 1024,
) -> DataFrame:
    """Return each query's top `k` rows in its first `visits` leaves, with `rank` and exact `score`.

    A query visits more leaves if those contain too few rows, and never matches its own id. Ties
    are broken by the smaller `vec_id`. Queries that are not valid for indexing return no rows.

    The leaves are concatenated and split into shards of about `shard_rows` rows, so a leaf skewed
    by duplicates spans several shards. Each task scans one shard for about `block_queries` queries.
    """
    dimensions = index.dimensions
    leaf_counts = index.leaf_rows
    offsets = np.cumsum(leaf_counts) - leaf_counts

    @arrow_udf("long")
    def assign_shard(leaf: pa.Array, salt: pa.Array) -> pa.Array:
        leaves = leaf.to_numpy()
        return pa.array(
            (offsets[leaves] + salt.to_numpy() % leaf_counts[leaves]) // shard_rows
        )

    def scan_shard(query_block: pa.Table, rows: pa.Table) -> pa.Table:
        query_vectors = _to_matrix(query_block, dimensions)
        rows = rows.sort_by("leaf")
        scores = _score_visited_leaves(
            query_vectors, query_block["leaves"].combine_chunks(), rows
        )
        return pa.table(
            _select_top_k(
                query_block["vec_id"].to_numpy(), query_vectors, rows, scores, k
            )
        )

    routed = stage(
        _route_queries(index, queries, k, visits, shard_rows), "vector-visits"
    )
    block_counts = routed.groupBy("shard").agg(
        ceil(count("*") / block_queries).alias("blocks")
    )
    block_counts = materialize_lookup_table(block_counts, "vector-blocks")
    query_blocks = routed.join(block_counts, "shard").select(
        *routed.columns, pmod(xxhash64("vec_id"), "blocks").alias("block")
    )
    sharded = index.rows.withColumn("shard", assign_shard("leaf", xxhash64("vec_id")))
    sharded = sharded.join(block_counts, "shard").select(
        *sharded.columns, explode(sequence(lit(0), col("blocks") - 1)).alias("block")
    )
    cogrouped = query_blocks.groupBy("shard", "block").cogroup(
        sharded.groupBy("shard", "block")
    )
    return _rank_top_k(cogrouped.applyInArrow(scan_shard, _RESULT_SCHEMA), k).select(
        "query_id", "rank", "vec_id", "score"
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    is_nonzero = exists("embedding", lambda value: value != 0)
    valid_vectors = vectors.filter(col("vec_id").isNotNull() & is_finite & is_nonzero)
    vec_id = col("vec_id").cast("long").alias("vec_id")
    return valid_vectors.groupBy(vec_id).agg(F.min("embedding").alias("embedding"))


def _sample_by_hash(vectors: DataFrame, num_rows: int, sample_size: int) -> pa.Table:
    """Return up to `sample_size` rows with the smallest hashes, pre-filtering to shrink the sort."""
    unit_hash = pmod(xxhash64("vec_id", lit("sample")), lit(2**52)) / 2**52
    candidates = vectors.filter(unit_hash * num_rows < 1.25 * sample_size + 32)
    return (
        candidates.orderBy(unit_hash, "vec_id")
        .limit(min(sample_size, num_rows))
        .toArrow()
    )


def _to_matrix(rows: pa.Table | pa.RecordBatch, dimensions: int) -> np.ndarray:
    values = pc.list_flatten(rows["embedding"]).to_numpy()
    return values.astype(np.float64).reshape(-1, dimensions)


def _route_queries(
    index: TreeIndex, queries: DataFrame, k: int, visits: int, shard_rows: int
) -> DataFrame:
    """Return one row per query and `shard`, with the `leaves` to visit in that shard."""
    tree = index.tree
    dimensions = index.dimensions
    leaf_counts = index.leaf_rows.tolist()
    end_offsets = np.cumsum(leaf_counts).tolist()

    def select_leaves_by_shard(query_vector: np.ndarray) -> dict[int, list[int]]:
        leaves_by_shard, num_visited, num_rows = {}, 0, 0
        for leaf in filter(leaf_counts.__getitem__, tree.best_bins(query_vector)):
            first_row = end_offsets[leaf] - leaf_counts[leaf]
            last_row = end_offsets[leaf] - 1
            for shard in range(first_row // shard_rows, last_row // shard_rows + 1):
                leaves_by_shard.setdefault(shard, []).append(leaf)
            num_visited = num_visited + 1
            num_rows = num_rows + leaf_counts[leaf]
            if num_visited >= visits and num_rows > k:
                break
        return leaves_by_shard

    def route_batches(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            for row_idx, query_vector in enumerate(_to_matrix(batch, dimensions)):
                leaves_by_shard = select_leaves_by_shard(query_vector)
                query = batch.take(np.full(len(leaves_by_shard), row_idx))
                yield {
                    "vec_id": query["vec_id"],
                    "embedding": query["embedding"],
                    "shard": list(leaves_by_shard),
                    "leaves": list(leaves_by_shard.values()),
                }

    queries = _filter_valid_vectors(queries).filter(size("embedding") == dimensions)
    return map_batches(
        queries,
        route_batches,
        f"{queries.schema.toDDL()}, shard long, leaves array<int>",
    )


def _score_visited_leaves(
    query_vectors: np.ndarray, visited_leaves: pa.ListArray, rows: pa.Table
) -> np.ndarray:
    """Score queries with one matrix product per leaf. Rows a query does not visit score -inf."""
    vectors = _to_matrix(rows, query_vectors.shape[1])
    row_leaves = rows["leaf"].to_numpy()
    leaves = visited_leaves.flatten().to_numpy()
    order = np.argsort(leaves, kind="stable")
    distinct_leaves, group_starts = np.unique(leaves[order], return_index=True)
    queries_per_leaf = np.split(
        item_row_indices(visited_leaves.value_lengths().to_numpy())[order],
        group_starts[1:],
    )
    scores = np.full((len(query_vectors), len(rows)), -np.inf)
    for leaf, query_indices in zip(distinct_leaves, queries_per_leaf):
        start, end = np.searchsorted(row_leaves, [leaf, leaf + 1])
        scores[query_indices, start:end] = (
            query_vectors[query_indices] @ vectors[start:end].T
        )
    return scores


def _select_top_k(
    query_ids: np.ndarray,
    query_vectors: np.ndarray,
    rows: pa.Table | pa.RecordBatch,
    scores: np.ndarray,
    k: int,
) -> Columns:
    """Return the top `k` rows for each query.

    A matrix product may round identical vectors differently. To make scores and ties deterministic,
    all rows above or within rounding error of the k-th score are rescored with a left-to-right sum.
    """
    vec_ids = rows["vec_id"].to_numpy()
    vectors = _to_matrix(rows, query_vectors.shape[1])
    max_abs_value = np.abs(vectors).max(initial=0.0)
    top_indices = [np.zeros(0, np.int64)]
    top_scores = [np.zeros(0)]
    for query_id, query_vector, approx_scores in zip(query_ids, query_vectors, scores):
        candidates = np.flatnonzero((approx_scores > -np.inf) & (vec_ids != query_id))
        if len(candidates) > k:
            tolerance = 1e-12 * max_abs_value * np.abs(query_vector).sum()
            candidates = candidates[
                approx_scores[candidates]
                >= np.partition(approx_scores[candidates], -k)[-k] - tolerance
            ]
        exact_scores = np.cumsum(vectors[candidates] * query_vector, axis=1)[:, -1]
        top_k = np.lexsort((vec_ids[candidates], -exact_scores))[:k]
        top_indices.append(candidates[top_k])
        top_scores.append(exact_scores[top_k])
    selected = np.concatenate(top_indices)
    return {
        "query_id": query_ids[item_row_indices(map(len, top_indices[1:]))],
        "vec_id": vec_ids[selected],
        "score": np.concatenate(top_scores),
        "leaf": rows["leaf"].to_numpy()[selected],
    }


def _rank_top_k(candidates: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return candidates.withColumn("rank", rank).filter(col("rank") <= k)
