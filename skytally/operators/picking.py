"""Select one complete row per key without shuffling all of a key's rows to a single task."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, max_by, min_by, struct, xxhash64

from skytally.functions.columns import ColumnOrName


def min_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: ColumnOrName,
    count_as: str | None = None,
) -> DataFrame:
    """Return the row with the minimum `order_by` per key, optionally with the key's row count."""
    return _select_row_per_key(df, keys, min_by, order_by, count_as)


def max_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: ColumnOrName,
    count_as: str | None = None,
) -> DataFrame:
    """Return the row with the maximum `order_by` per key, optionally with the key's row count."""
    return _select_row_per_key(df, keys, max_by, order_by, count_as)


def _select_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    agg_func: Callable[[Column, ColumnOrName], Column],
    order_by: ColumnOrName,
    count_as: str | None,
) -> DataFrame:
    """Select rows with an aggregate instead of a window, so each map task emits one row per hot key."""
    # Grouping normalizes -0.0 to 0.0, so double-typed keys are also read from the selected row.
    payload_cols = [
        name for name, dtype in df.dtypes if name not in keys or dtype == "double"
    ]
    # Spark plans this as a sort aggregate. A leading hash resolves nearly every comparison on the
    # sort prefix, which halves the runtime when the first key column has many ties.
    aggregated = df.groupBy(xxhash64(*keys), *keys).agg(
        agg_func(struct(*payload_cols), order_by).alias("chosen"),
        count("*").alias("candidates"),
    )
    output_cols = [
        col(f"chosen.{name}" if name in payload_cols else name) for name in df.columns
    ]
    return aggregated.select(
        *output_cols, *([col("candidates").alias(count_as)] if count_as else [])
    )
