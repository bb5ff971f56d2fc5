"""Detect airfields as connected components of grid cells with on-ground observations.

Components are first labelled within square tiles, one task per tile. Only a tile's border cells can
connect to another tile, so only they are passed to the next, larger tile level. A component of any
size is therefore resolved in a fixed number of steps, and the grid geometry bounds each task's size.
"""

import sys
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, coalesce, col, count, count_distinct, floor

from skytally.functions.geo import has_valid_coordinates
from skytally.sources.scratch import materialize_lookup_table

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CELLS_PER_DEGREE = 128

# Cell ids are column-major from the south-west. A component is labelled with its minimum cell id.
_CELL_COLUMN_STRIDE = 2**16
_WEST = -180 * CELLS_PER_DEGREE
_SOUTH = -90 * CELLS_PER_DEGREE

# Tile side lengths, in cells. Each divides the next, and the last spans the map. Even with every
# cell occupied, a first-level tile has a million cells and all borders together have 4.2 million.
TILE_SIDES = (1_024, _CELL_COLUMN_STRIDE)


def ground_sites(
    flights: DataFrame, tile_sides: Sequence[int] = TILE_SIDES
) -> DataFrame:
    """Return one row per 8-connected component of cells, with its traffic counts and centroid."""
    column = floor(col("longitude") * CELLS_PER_DEGREE) - _WEST
    row = floor(col("latitude") * CELLS_PER_DEGREE) - _SOUTH
    ground_points = flights.filter(
        col("on_ground") & has_valid_coordinates()
    ).withColumn("cell", column * _CELL_COLUMN_STRIDE + row)
    cells = ground_points.select("cell").distinct().withColumn("patch", col("cell"))
    sites = materialize_lookup_table(
        _label_connected_components(cells, tile_sides).select("cell", "site"),
        "ground-sites",
    )

    traffic = (
        ground_points.join(sites, "cell")
        .groupBy("site")
        .agg(
            count_distinct("cell").alias("cells"),
            count("*").alias("observations"),
            count_distinct("icao24").alias("aircraft"),
            avg("latitude").alias("latitude"),
            avg("longitude").alias("longitude"),
        )
    )
    column, row = _decode_cell("site")
    cell_x = (column + _WEST).cast("int")
    cell_y = (row + _SOUTH).cast("int")
    return traffic.select(cell_x.alias("cell_x"), cell_y.alias("cell_y"), "*").drop(
        "site"
    )


def _decode_cell(cell_col: str) -> tuple[Column, Column]:
    return (
        floor(col(cell_col) / _CELL_COLUMN_STRIDE),
        col(cell_col) % _CELL_COLUMN_STRIDE,
    )


def _label_connected_components(
    cells: DataFrame, tile_sides: Sequence[int]
) -> DataFrame:
    """Add the final component label, `site`, to each `cell` with a provisional label, `patch`."""
    side, *larger_sides = tile_sides
    column, row = _decode_cell("cell")
    labelled = cells.groupBy(floor(column / side), floor(row / side)).applyInArrow(
        _merge_adjacent_components, "cell long, patch long, site long"
    )
    if not larger_sides:
        return labelled

    is_border = (column % side).isin(0, side - 1) | (row % side).isin(0, side - 1)
    border_cells = labelled.filter(is_border).select("cell", col("site").alias("patch"))
    label_mapping = (
        _label_connected_components(border_cells, larger_sides)
        .select("patch", "site")
        .distinct()
        .toDF("site", "merged")
    )
    return labelled.join(label_mapping, "site", "left").select(
        "cell", "patch", coalesce("merged", "site").alias("site")
    )


def _merge_adjacent_components(tile: pa.Table) -> pa.Table:
    """Merge adjacent components within one tile, using union-find vectorized over all edges."""
    tile = tile.sort_by("cell")
    cells = tile["cell"].to_numpy()
    labels, label_indexes = np.unique(tile["patch"].to_numpy(), return_inverse=True)

    neighbours = cells[:, None] + np.array(
        [1, _CELL_COLUMN_STRIDE - 1, _CELL_COLUMN_STRIDE, _CELL_COLUMN_STRIDE + 1]
    )
    neighbour_indexes = np.searchsorted(cells, neighbours).clip(max=len(cells) - 1)
    cell_indexes, direction = np.nonzero(cells[neighbour_indexes] == neighbours)
    left = label_indexes[cell_indexes]
    right = label_indexes[neighbour_indexes[cell_indexes, direction]]

    root = np.arange(len(labels))
    while (root[left] != root[right]).any():
        edge_roots = np.stack([root[left], root[right]])
        np.minimum.at(root, edge_roots.max(axis=0), edge_roots.min(axis=0))
        while (root[root] != root).any():
            root = root[root]
    return tile.append_column("site", pa.array(labels[root[label_indexes]]))
