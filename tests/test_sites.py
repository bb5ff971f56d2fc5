import itertools
import random

import pytest

from skytally.operators.sites import TILE_SIDES, ground_sites
from tests.building import make_flight, make_df
from tests.comparing import assert_same_rows


def flood_fill(cells):
    unvisited = set(cells)
    while unvisited:
        component = [unvisited.pop()]
        for x, y in component:
            neighbors = unvisited & set(
                itertools.product((x - 1, x, x + 1), (y - 1, y, y + 1))
            )
            unvisited -= neighbors
            component.extend(neighbors)
        yield *min(component), len(component)


@pytest.mark.parametrize("tile_sides", [TILE_SIDES, (16, 64, 65_536)])
def test_ground_sites_match_flood_fill(spark, tile_sides):
    rng = random.Random(5)
    random_cells = {
        (x, y) for x in range(470, 560) for y in range(-290, -220) if rng.random() < 0.4
    }
    diagonal_cells = {(3_000 + n, 2_500 - n) for n in range(2_500)}
    corner_cells = set(
        itertools.product((-180 * 128, 180 * 128), (-90 * 128, 90 * 128))
    )
    cells = random_cells | diagonal_cells | corner_cells
    rows = [
        make_flight(longitude=x / 128, latitude=y / 128, on_ground=True)
        for x, y in cells
    ]
    rows += [
        make_flight(),
        make_flight(on_ground=None),
        make_flight(on_ground=True, latitude=91.0),
    ]

    sites_df = ground_sites(make_df(spark, rows), tile_sides)
    assert_same_rows(sites_df.select("cell_x", "cell_y", "cells"), flood_fill(cells))
