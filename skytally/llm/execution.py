"""Helpers for running NumPy kernels on Arrow batches and materializing intermediate tables."""

import sys
from collections.abc import Callable, Iterable, Iterator, Mapping
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import floor, greatest, lit, log2, pmod, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skytally.session import session_settings
from skytally.sources.scratch import materialize, new_scratch_path, scratch_scope

Batches = Iterable[pa.RecordBatch]
Columns = Mapping[str, Any]

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__package__])

_STAGE_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


def stage(df: DataFrame, label: str) -> DataFrame:
    """Materialize a DataFrame in the shared scratch directory and clean up its shuffle files.

    Downstream steps read the table instead of recomputing it, even after an executor is lost.
    """
    with session_settings(df.sparkSession, _STAGE_SETTINGS):
        return materialize(df, label)


def materialize_and_clean_up(
    spark: SparkSession, build_fn: Callable[[], DataFrame], label: str
) -> DataFrame:
    """Materialize the result of `build_fn` like `stage`, then delete its intermediate tables."""
    path = new_scratch_path(spark, label)
    with scratch_scope(spark):
        df = build_fn()
        with session_settings(spark, _STAGE_SETTINGS):
            df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def map_batches(
    df: DataFrame, kernel: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """Apply `mapInArrow` with a kernel that yields mappings of column name to list or array."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def run_kernel(batches: Batches) -> Iterator[pa.RecordBatch]:
        for columns in kernel(batches):
            yield pa.RecordBatch.from_pydict(columns, schema=arrow_schema)
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(run_kernel, schema)


def split_batches(
    batches: Batches, column: str = "text", size: int = 2**20
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into slices holding about `size` bytes of `column`.

    If the column has an integer type, its values are used as the row sizes in bytes.
    """
    for batch in batches:
        values = batch[column]
        lengths = (
            values if pa.types.is_integer(values.type) else pc.binary_length(values)
        )
        cumulative_bytes = np.cumsum(lengths.fill_null(0).to_numpy())
        starts = np.flatnonzero(np.diff(cumulative_bytes // size, prepend=-1))
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            yield batch.slice(start, end - start)


def item_row_indices(counts: Iterable[int]) -> np.ndarray:
    """Return the row index of each item in a flattened array, given the item count per row."""
    counts = np.fromiter(counts, np.int64)
    return np.repeat(np.arange(len(counts)), counts)


def most_frequent_condition(df: DataFrame, key: str, limit: int) -> Column:
    """Build a filter for approximately the top `limit` rows by `frequency`, among those above 1.

    The cutoff comes from a histogram of at most 512 bins, which avoids sorting the table. The bin
    that exceeds the limit is sampled by the hash of `key`, which must be unique.
    """
    frequency_bin = floor(8 * log2(greatest("frequency", lit(1))))
    histogram = df.where(frequency_bin > 0).groupBy(frequency_bin).count().collect()
    for bin_index, row_count in sorted(histogram, reverse=True):
        if row_count > limit:
            is_sampled = pmod(xxhash64(key), lit(row_count)) < limit
            return (frequency_bin > bin_index) | (
                (frequency_bin == bin_index) & is_sampled
            )
        limit -= row_count
    return frequency_bin > 0
