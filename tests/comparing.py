"""Helpers for comparing Spark results with expected rows and DuckDB reference results."""

import math
import sys
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from skytally.queries import Query

TABLES = ("flights", "snapshots", "flight_changes", "flight_docs", "relay_flights")

_DUCKDB_TO_SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection and register each table found in `data_dir`."""
    connection = duckdb.connect()
    for table in TABLES:
        path = Path(data_dir, f"{table}.parquet")
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create(table)
    return connection


def get_reference_sql(query: Query) -> str | None:
    """Return the `<QUERY_NAME>_SQL` constant from the query's module, or None if undefined."""
    return getattr(sys.modules[query.__module__], f"{query.__name__.upper()}_SQL", None)


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the column names, types and rows match DuckDB's result for `sql`."""
    expected = connect_duckdb(data_dir).sql(sql)
    types = [
        _DUCKDB_TO_SPARK_TYPES.get(str(dtype), str(dtype).lower())
        for dtype in expected.types
    ]
    assert result_df.dtypes == list(zip(expected.columns, types))
    assert_same_rows(result_df, expected.fetchall())


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that the rows are equal, ignoring order and small floating-point differences."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_is_same, got, wanted)
        ), f"{got} != {wanted}"


def _sort_rows(rows: DataFrame | Iterable) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [
            f"{value + 0.0:.6e}" if isinstance(value, float) else "" for value in row
        ]

    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return sorted(map(tuple, rows), key=sort_key)


def _is_same(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, (int, float)):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-8)
    return got == wanted


def great_circle_km(start: dict, end: dict) -> float:
    """Return the great-circle distance between two rows, using the spherical Vincenty formula."""
    lat1 = math.radians(start["latitude"])
    lat2 = math.radians(end["latitude"])
    delta_lon = math.radians(end["longitude"] - start["longitude"])
    east = math.cos(lat2) * math.sin(delta_lon)
    north = math.cos(lat1) * math.sin(lat2) - math.sin(lat1) * math.cos(
        lat2
    ) * math.cos(delta_lon)
    cos_angle = math.sin(lat1) * math.sin(lat2) + math.cos(lat1) * math.cos(
        lat2
    ) * math.cos(delta_lon)
    return 6_371 * math.atan2(math.hypot(east, north), cos_angle)
