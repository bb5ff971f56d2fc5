import math
import random

import pytest
from pyspark.sql.functions import ceil, col, lit

from skytally.operators.quantiles import values_at_ranks
from tests.building import make_flight, make_df


@pytest.mark.parametrize("bins", [8, 16_384])
def test_values_at_ranks_match_full_sort(spark, bins):
    rng = random.Random(3)
    groups = {
        "crowded": [200 + rng.random() * 1e-9 for _ in range(900)],
        "spread": [
            rng.uniform(-1, 1) * 10 ** rng.randint(-300, 300) for _ in range(300)
        ],
        "tied": [0.0] * 200 + [-0.0] * 50 + [1.0] * 3,
        "extreme": [-1.7e308, 1.7e308, 1.69e308],
        None: [7.0],
    }
    rows = [
        make_flight(origin_country=key, velocity=value)
        for key in groups
        for value in groups[key]
    ]
    size = col("size")
    ranks = {"least": lit(1), "middle": ceil(size / 2), "greatest": size}

    actual_df = values_at_ranks(
        make_df(spark, rows), ["origin_country"], "velocity", ranks, bins
    )

    assert {row[0]: tuple(row[1:]) for row in actual_df.collect()} == {
        key: (
            len(values),
            min(values),
            sorted(values)[math.ceil(len(values) / 2) - 1],
            max(values),
        )
        for key, values in groups.items()
    }
