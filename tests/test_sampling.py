import math
import random
import statistics
from collections import Counter, defaultdict

import pytest

from skytally.operators.maps import sample_positions
from tests.building import make_flight, make_df
from tests.comparing import assert_same_rows


@pytest.fixture(scope="module")
def rows():
    """Return skewed data with half the rows in one cell, which a simple random sample would misrepresent."""
    rng = random.Random(6)
    return [
        make_flight(
            longitude=rng.gauss(0, 3) if n % 2 else rng.random(),
            latitude=rng.gauss(0, 3) if n % 2 else rng.random(),
            on_ground=rng.choice([True, True, False, False, None]),
            timestamp=600 * rng.randrange(4_000) if n % 50 else None,
        )
        for n in range(8_000)
    ]


def test_samples_up_to_20_distinct_rows_per_cell_with_weights_summing_to_cell_size(
    spark, rows
):
    invalid_rows = [
        make_flight(latitude=math.nan),
        make_flight(longitude=181.0),
        make_flight(latitude=None),
    ]
    sample = sample_positions(make_df(spark, rows + invalid_rows)).collect()
    rows_by_id = {row["id"]: row for row in rows}
    samples_by_cell = defaultdict(list)
    for sampled_row in sample:
        source_row = rows_by_id.pop(sampled_row.id)
        assert (sampled_row.latitude, sampled_row.longitude) == (
            source_row["latitude"],
            source_row["longitude"],
        )
        samples_by_cell[sampled_row.cell_x, sampled_row.cell_y].append(sampled_row)

    cell_sizes = Counter(
        (math.floor(row["longitude"]), math.floor(row["latitude"])) for row in rows
    )
    assert samples_by_cell.keys() == cell_sizes.keys()
    for cell, size in cell_sizes.items():
        assert sorted(row.draw for row in samples_by_cell[cell]) == list(
            range(1, min(size, 20) + 1)
        )
        assert {row.weight for row in samples_by_cell[cell]} == {size / min(size, 20)}
    assert_same_rows(
        sample_positions(make_df(spark, rows[::-1]).repartition(5)), sample
    )


@pytest.mark.parametrize("seed", range(3))
def test_weighted_estimates_approximate_true_proportions(spark, rows, seed):
    weights = dict(
        sample_positions(make_df(spark, rows), seed=seed)
        .select("id", "weight")
        .collect()
    )
    median = statistics.median(
        row["timestamp"] for row in rows if row["timestamp"] is not None
    )
    on_ground_rows = [row for row in rows if row["on_ground"]]
    early_rows = [
        row
        for row in rows
        if row["timestamp"] is not None and row["timestamp"] < median
    ]
    for subset in (on_ground_rows, early_rows):
        estimate = sum(weights.get(row["id"], 0) for row in subset)
        assert estimate / len(rows) == pytest.approx(len(subset) / len(rows), abs=0.03)


def test_rare_rows_have_equal_inclusion_probability(spark):
    cells = [(float(x), float(y)) for x in range(30) for y in range(20)]
    rows = [
        make_flight(longitude=x, latitude=y, on_ground=n == 0)
        for x, y in cells
        for n in range(10)
    ]
    sampled_ids = {
        row.id for row in sample_positions(make_df(spark, rows), per_cell=3).collect()
    }
    for n in range(10):
        inclusion_rate = statistics.mean(
            row["id"] in sampled_ids for row in rows[n::10]
        )
        assert inclusion_rate == pytest.approx(0.3, abs=0.07)
