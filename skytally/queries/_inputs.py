"""Helpers for reading the input tables in a data directory and creating scratch stores for jobs."""

import re
import threading

from pyspark.sql import DataFrame, SparkSession

from skytally import schemas
from skytally.operators.trend import hourly_trend, trend_sort_order
from skytally.sources.exports import write_csv
from skytally.sources.landed import read_files, read_snapshots, stream_files
from skytally.sources.scratch import new_scratch_path
from skytally.sources.store import Store
from skytally.sources.tables import BASE_LABEL


def table_path(data_dir: str, table_name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"


def flights(spark: SparkSession, data_dir: str, streaming: bool = False) -> DataFrame:
    reader = stream_files if streaming else read_files
    return reader(spark, table_path(data_dir, "flights"), schemas.FLIGHTS)


def relay_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_files(
        spark, table_path(data_dir, "relay_flights"), schemas.RELAY_FLIGHTS
    )


def snapshots(spark: SparkSession, data_dir: str, streaming: bool = False) -> DataFrame:
    return read_snapshots(spark, table_path(data_dir, "snapshots"), streaming=streaming)


def read_change_feed(
    spark: SparkSession, data_dir: str, streaming: bool = False
) -> DataFrame:
    reader = stream_files if streaming else read_files
    return reader(spark, table_path(data_dir, "flight_changes"), schemas.CHANGES)


def dump_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_files(spark, table_path(data_dir, "flight_docs"), schemas.DUMP_LINES)


def create_empty_store(spark: SparkSession) -> Store:
    """Create an empty scratch store.

    Each thread reuses one database so that scratch stores do not accumulate in a persistent
    metastore.
    """
    thread_name = re.sub("[^a-z0-9]", "_", threading.current_thread().name.lower())
    return Store(
        spark, new_scratch_path(spark, "store"), f"skytally_scratch_{thread_name}"
    )


def create_store_with_flights(spark: SparkSession, data_dir: str) -> Store:
    """Create a scratch store seeded with a copy of the observations in `data_dir`."""
    store = create_empty_store(spark)
    store.flights.append(flights(spark, data_dir), BASE_LABEL)
    return store


def export_scratch_trend(spark: SparkSession, data_dir: str) -> str:
    """Write the hourly trend of the observations in `data_dir` to a scratch CSV; return its path."""
    path = f"{new_scratch_path(spark, 'csv-export')}/trend.csv"
    write_csv(hourly_trend(flights(spark, data_dir)), path, trend_sort_order())
    return path
