import math
import random
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from skytally.models.regions import describe_regions, fit_regions
from tests.building import make_flight, make_df
from tests.messy_data import messy_flights


def to_unit_vectors(positions):
    lon, lat = np.radians(np.array(positions, dtype=float)).T
    return np.c_[np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)]


def pairwise_distances_km(points, centroids):
    return (
        2
        * 6_371
        * np.arcsin(np.linalg.norm(points[:, None] - centroids, axis=2).clip(max=2) / 2)
    )


def one_town():
    rng = random.Random(8)
    return [
        make_flight(longitude=rng.random(), latitude=rng.random()) for _ in range(400)
    ]


@pytest.mark.parametrize("source", ["sample", "messy", "one town"])
def test_region_clustering_converges_and_covers_all_positions(spark, small_dir, source):
    load_sample = pq.read_table(f"{small_dir}/flights.parquet").to_pylist
    rows = {"sample": load_sample, "messy": messy_flights, "one town": one_town}[
        source
    ]()
    positions = [(row["longitude"], row["latitude"]) for row in rows]
    positions = [
        (x, y)
        for x, y in positions
        if None not in (x, y) and abs(x) <= 180 and abs(y) <= 90
    ]
    flights_df = make_df(spark, rows)

    regions = (
        describe_regions(flights_df, fit_regions(flights_df))
        .orderBy("region")
        .collect()
    )

    centroids = [(row.longitude, row.latitude) for row in regions]
    assert [row.region for row in regions] == list(range(20)) and centroids == sorted(
        centroids
    )
    points = to_unit_vectors(positions)
    distances = pairwise_distances_km(points, to_unit_vectors(centroids))
    assignments = distances.argmin(axis=1)
    cost = distances.min(axis=1) ** 2
    cost_after_update = 0
    for row in regions:
        in_region = assignments == row.region
        assert row.observations == in_region.sum()
        assert row.rms_km == pytest.approx(math.sqrt(cost[in_region].mean()), abs=1e-6)
        vector_sum = points[in_region].sum(axis=0, keepdims=True)
        cost_after_update += (
            pairwise_distances_km(
                points[in_region], vector_sum / np.linalg.norm(vector_sum)
            )
            ** 2
        ).sum()
    assert cost_after_update >= 0.98 * cost.sum()

    cell_counts = Counter(
        (x // 10 * 10 + 5, y // 10 * 10 + 5) for x, y in sorted(positions)
    )
    baseline_centroids = to_unit_vectors(
        [cell for cell, _ in cell_counts.most_common(20)]
    )
    assert (
        cost.sum()
        <= (pairwise_distances_km(points, baseline_centroids).min(axis=1) ** 2).sum()
    )


def test_few_distinct_positions_each_get_a_region(spark):
    positions = [(10.0, 50.0)] * 30 + [(10.001, 50.0), (10.002, 50.0), (-170.0, -50.0)]
    flights_df = make_df(
        spark, [make_flight(longitude=x, latitude=y) for x, y in positions]
    )
    assert fit_regions(flights_df).tolist() == sorted(map(list, set(positions)))


def test_centroids_are_independent_of_row_order(spark, small_dir):
    flights_df = spark.read.parquet(f"{small_dir}/flights.parquet")
    assert np.array_equal(
        fit_regions(flights_df), fit_regions(flights_df.repartition(7))
    )
