import math
from collections import defaultdict

import numpy as np
import pytest

from skytally.llm import queries
from skytally.llm.neighbours import build_index, calibrate, search
from tests.llm.building import with_conflicting_columns


def table(spark, rows):
    vectors_df = spark.createDataFrame(
        rows, "vec_id long, embedding array<float>"
    ).coalesce(2)
    return with_conflicting_columns(vectors_df, "leaf", "shard", "query_id", "rank")


def brute_force_neighbours(vectors, query_ids, k):
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()), np.float64)
    neighbours = {}
    for query_id in query_ids:
        scores = np.cumsum(matrix * np.array(vectors[query_id], np.float64), axis=1)[
            :, -1
        ]
        top_k = [i for i in np.lexsort((ids, -scores)) if ids[i] != query_id][:k]
        neighbours[query_id] = [(ids[i], scores[i]) for i in top_k]
    return neighbours


def group_by_query(result_df):
    neighbours = defaultdict(list)
    for row in result_df.orderBy("query_id", "rank").collect():
        neighbours[row.query_id].append((row.vec_id, row.score))
        assert row.rank == len(neighbours[row.query_id])
    return neighbours


def recall(actual, expected):
    return np.mean(
        [
            pair in actual[query_id]
            for query_id in expected
            for pair in expected[query_id]
        ]
    )


@pytest.fixture(scope="module")
def clustered(spark):
    """Index, queries and ground truth for clustered vectors of varying norm, a third identical."""
    rng = np.random.default_rng(0)
    points = rng.normal(size=(40, 12))[rng.integers(40, size=3000)] + rng.normal(
        0, 0.3, (3000, 12)
    )
    points = (points * rng.uniform(0.5, 2, (3000, 1))).astype(np.float32)
    points[::3] = points[0]
    vectors = dict(enumerate(points.tolist()))
    vectors_df = table(spark, list(vectors.items()))
    index = build_index(vectors_df, branching=4, leaf_size=16, sample_values=12 * 1500)
    return (
        index,
        vectors_df.filter("vec_id % 20 = 0"),
        brute_force_neighbours(vectors, range(0, 3000, 20), 10),
    )


def test_exhaustive_search_is_exact_across_shards_and_blocks(clustered):
    index, queries_df, expected = clustered
    assert index.leaf_rows.sum() == 3000
    result_df = search(
        index, queries_df, 10, visits=index.tree.size, shard_rows=400, block_queries=64
    )
    assert group_by_query(result_df) == expected


def test_calibrated_search_reaches_target_recall_without_full_scan(clustered):
    index, queries_df, expected = clustered
    calibration = calibrate(index, queries_df, 10, recall=0.95, sample_size=75)
    assert (
        calibration.recall >= 0.95
        and calibration.visits < np.count_nonzero(index.leaf_rows) / 2
    )
    assert (
        recall(
            group_by_query(search(index, queries_df, 10, calibration.visits)), expected
        )
        >= 0.9
    )


def test_sample_recall_against_brute_force(spark, medium_dir):
    vectors_df = queries.read_table(spark, medium_dir, "embeddings").select(
        "vec_id", "embedding"
    )
    vectors = dict(vectors_df.collect())
    expected = brute_force_neighbours(
        vectors, [vec_id for vec_id in vectors if vec_id % 20 == 0], 20
    )
    actual = group_by_query(queries.nearest_neighbours(spark, medium_dir))
    assert {len(neighbours) for neighbours in actual.values()} == {20} and recall(
        actual, expected
    ) >= 0.9


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    valid = {1: [1.0, 0.0], 2: [0.0, 2.0], 3: [0.0, 2.0], 4: [-(2.0**120), 1.0]}
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, math.inf],
        [1.0] * 999,
    ]
    bad_id_rows = [(1, [1.0, 0.0]), (1, [5.0, 5.0]), (None, [9.0, 9.0])]
    vectors_df = table(
        spark, [*valid.items(), *enumerate(invalid, start=10), *bad_id_rows]
    )
    result_df = search(build_index(vectors_df), vectors_df, k=20, visits=1)
    assert group_by_query(result_df) == brute_force_neighbours(valid, valid, 20)


def test_empty_input_returns_no_neighbours(spark):
    empty_df = table(spark, [])
    index = build_index(empty_df)
    assert (
        search(index, empty_df, 5, calibrate(index, empty_df, 5).visits).collect() == []
    )
