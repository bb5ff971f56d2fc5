"""Exact order statistics for groups that are too large to sort or hold in a single task.

Spark's built-in `percentile` keeps all distinct values of a group in one task's memory. This
module instead uses a histogram to locate the value range containing each target rank, then
refines that range until it is a single value. Measurements with a few decimal places take two
scans at any data volume, and no input takes more than five.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    floor,
    inline,
    lit,
    log2,
    signum,
    struct,
    try_divide,
    when,
)

from skytally.sources.scratch import materialize_lookup_table

# Number of bins a range is split into per scan. Also bounds the rows a task sorts for one rank.
BINS_PER_SPLIT = 16_384

_BINS_PER_DOUBLING = 16
_SEARCH_KEYS = ("group", "size", "name", "rank")


def values_at_ranks(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    ranks: Mapping[str, Column],
    num_bins: int = BINS_PER_SPLIT,
) -> DataFrame:
    """Return the values at the given ranks in each group's ascending sort order.

    `value_col` must be a finite number in every row. `ranks` maps output column names to 1-based
    ranks, given as expressions over the `size` column (the group's row count).
    The result has the keys, `size` and one column per rank. Null keys also form groups.
    """
    ranges = materialize_lookup_table(
        _build_initial_ranges(df, keys, value_col, ranks), "rank-ranges"
    )
    values = df.select(struct(*keys).alias("group"), col(value_col).alias("value"))

    low, high = col("low"), col("high")
    fraction = try_divide(col("value") - low, high - low)
    bin_expr = when(col("rows") <= num_bins, col("value")).otherwise(
        floor(fraction * num_bins)
    )
    while not ranges.filter(low < high).isEmpty():
        ranges = materialize_lookup_table(
            _narrow_ranges(values, ranges, bin_expr), "rank-ranges"
        )

    columns = [F.max(when(col("name") == name, low)).alias(name) for name in ranks]
    return (
        ranges.groupBy("group", "size").agg(*columns).select("group.*", "size", *ranks)
    )


def _build_initial_ranges(
    df: DataFrame, keys: Sequence[str], value_col: str, ranks: Mapping[str, Column]
) -> DataFrame:
    """Find each rank's initial range using logarithmic bins (67,000 cover all finite numbers)."""
    bins = df.groupBy(*keys, _coarse_bin(col(value_col))).agg(
        *_bin_statistics(value_col)
    )
    target_ranks = [
        struct(lit(name).alias("name"), rank.cast("long").alias("rank"))
        for name, rank in ranks.items()
    ]
    group_window = Window.partitionBy(*keys)
    candidate_bins = bins.withColumns(
        {
            "group": struct(*keys),
            "size": F.sum("rows").over(group_window),
            "below": F.sum("rows").over(group_window.orderBy("low")) - col("rows"),
        }
    ).select("*", inline(array(*target_ranks)))
    return _select_bin_for_rank(candidate_bins)


def _narrow_ranges(values: DataFrame, ranges: DataFrame, bin_expr: Column) -> DataFrame:
    """Split each range into bins and keep the bin that contains the target rank."""
    values_in_range = (
        values.withColumn("coarse_bin", _coarse_bin(col("value")))
        .join(
            ranges.withColumn("coarse_bin", _coarse_bin(col("low"))),
            ["group", "coarse_bin"],
        )
        .filter(col("value").between(col("low"), col("high")))
    )
    bins = values_in_range.groupBy(*_SEARCH_KEYS, bin_expr.alias("bin")).agg(
        *_bin_statistics("value")
    )
    cumulative_count = F.sum("rows").over(
        Window.partitionBy("group", "name").orderBy("low")
    )
    return _select_bin_for_rank(
        bins.withColumn("below", cumulative_count - col("rows"))
    )


def _coarse_bin(value: Column) -> Column:
    # The smallest positive double is 2**-1074, so only zero maps to bin 0.
    biased_exponent = coalesce(log2(F.abs(value.cast("double"))) + 1_075, lit(0.0))
    return floor(signum(value) * biased_exponent * _BINS_PER_DOUBLING)


def _bin_statistics(value_col: str) -> list[Column]:
    return [
        count("*").alias("rows"),
        F.min(value_col).alias("low"),
        F.max(value_col).alias("high"),
    ]


def _select_bin_for_rank(bins: DataFrame) -> DataFrame:
    with_relative_rank = bins.withColumn("rank", col("rank") - col("below"))
    matching_bins = with_relative_rank.filter(col("rank").between(1, col("rows")))
    return matching_bins.select(*_SEARCH_KEYS, "rows", "low", "high")
