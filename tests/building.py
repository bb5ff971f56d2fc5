"""Builders for small test inputs. All aircraft, countries and responses are synthetic."""

import itertools
import json
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skytally import schemas
from skytally.sources.observations import ObservationTable
from skytally.sources.tables import Table

# Monday, 2024-01-01 00:00:00 UTC.
MIDNIGHT_EPOCH = 1_704_067_200

_id_counter = itertools.count()


def make_flight(**overrides) -> dict:
    """Build a default airborne observation with a unique id and apply `overrides`."""
    defaults = {
        "id": f"row-{next(_id_counter):07d}",
        "icao24": "abc123",
        "callsign": "TEST1   ",
        "origin_country": "Aland",
        "longitude": 10.0,
        "latitude": 50.0,
        "velocity": 200.0,
        "on_ground": False,
        "timestamp": MIDNIGHT_EPOCH,
    }
    assert overrides.keys() <= defaults.keys()
    return defaults | overrides


def make_state_vector(**overrides) -> list:
    """Build the state vector the API would return for `make_flight(**overrides)`."""
    row = make_flight(**overrides)
    identity = [row["icao24"], row["callsign"], row["origin_country"]]
    position = [row["longitude"], row["latitude"]]
    return [*identity, 0, 0, *position, 0, row["on_ground"], row["velocity"]]


def response(
    body: dict | str | None, status_code: int | None = 200, fetched_at: int = 999
) -> dict:
    """Build a raw API response with a unique id. Only dict bodies are serialized to JSON."""
    return {
        "snapshot_id": next(_id_counter),
        "fetched_at": fetched_at,
        "status_code": status_code,
        "body": json.dumps(body) if isinstance(body, dict) else body,
    }


def make_change_record(
    change_id: int, old: dict | None = None, new: dict | None = None
) -> dict:
    """Build a change feed record."""
    received_at = MIDNIGHT_EPOCH + change_id
    return {
        "change_id": change_id,
        "received_at": received_at,
        "old_val": old,
        "new_val": new,
    }


def make_df(
    spark: SparkSession, rows: Iterable[dict], schema: StructType = schemas.FLIGHTS
) -> DataFrame:
    return spark.createDataFrame(_to_arrow_table(rows, schema), schema)


def write_landing_file(
    directory: Path, rows: Iterable[dict], schema: StructType
) -> str:
    """Atomically add one Parquet file to a directory and return the directory path."""
    directory.mkdir(parents=True, exist_ok=True)
    temp_path = directory / f"_{uuid.uuid4().hex}"
    pq.write_table(_to_arrow_table(rows, schema), temp_path)
    temp_path.rename(directory / f"part-{next(_id_counter):07d}.parquet")
    return str(directory)


def as_tuples(rows: Iterable[dict]) -> list[tuple]:
    return [tuple(row.values()) for row in rows]


@contextmanager
def crash_at(method_name: str, table_name: str) -> Iterator[None]:
    """Inject a failure into a method of the named table and assert that the block raises it."""
    table_cls = ObservationTable if table_name == "flights" else Table
    original = getattr(table_cls, method_name)

    def patched_method(self, *args, **kwargs):
        if self.name.endswith(f".{table_name}"):
            raise RuntimeError("simulated crash")
        return original(self, *args, **kwargs)

    with mock.patch.object(table_cls, method_name, patched_method):
        with pytest.raises(Exception, match="simulated crash"):
            yield


def _to_arrow_table(rows: Iterable[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))
