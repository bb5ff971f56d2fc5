"""Approximate distinct counts, quantiles and frequent items from bounded-size sketches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    date_sub,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    struct,
    trim,
    weekday,
    xxhash64,
)

from skytally.functions.clock import utc_day
from skytally.operators.cleaning import filter_finite_velocity, filter_has_timestamp

# 2**14 registers take 8 KB and have a standard error of 0.8%.
AIRCRAFT_SKETCH_BITS = 14

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5_000

# Callsigns with at least this share of the observations are always reported.
MIN_CALLSIGN_SHARE = 0.002

_SPEED_QUANTILES = {"p50_speed": 0.5, "p90_speed": 0.9, "p99_speed": 0.99}

# Per-partition callsign sketches are merged into this many groups before the final merge.
_MERGE_GROUPS = 256


def daily_aircraft_sketches(flights: DataFrame) -> DataFrame:
    """Build a HyperLogLog `sketch` of the aircraft per country and UTC day, with the row count."""
    # Hash each address first, because the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("icao24"), AIRCRAFT_SKETCH_BITS)
    return (
        filter_has_timestamp(flights)
        .filter(col("icao24").isNotNull())
        .groupBy("origin_country", utc_day().alias("day"))
        .agg(count("*").alias("observations"), sketch.alias("sketch"))
    )


def aircraft_by_period(sketches: DataFrame) -> DataFrame:
    """Estimate distinct aircraft per country for 'day', 'week' and 'all' from daily sketches."""
    day = col("day")
    period_starts = {
        "day": day,
        "week": date_sub(day, weekday(day)),
        "all": lit(None).cast("date"),
    }
    periods = [
        struct(lit(period).alias("period"), start.alias("period_start"))
        for period, start in period_starts.items()
    ]
    return (
        sketches.select("*", inline(array(*periods)))
        .groupBy("origin_country", "period", "period_start")
        .agg(
            F.sum("observations").alias("observations"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("aircraft"),
        )
    )


def daily_speed_quantiles(flights: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of airborne speeds per UTC day."""
    airborne = filter_has_timestamp(filter_finite_velocity(flights)).filter(
        ~col("on_ground")
    )
    quantiles = percentile_approx(
        "velocity", list(_SPEED_QUANTILES.values()), QUANTILE_ACCURACY
    )
    return airborne.groupBy(utc_day().alias("day")).agg(
        count("*").alias("observations"),
        *(quantiles[index].alias(name) for index, name in enumerate(_SPEED_QUANTILES)),
    )


def frequent_callsigns(
    flights: DataFrame, min_share: float = MIN_CALLSIGN_SHARE
) -> DataFrame:
    """Return every trimmed callsign with at least `min_share` of the rows, and none below half that.

    A frequent-items sketch that tracks `m` items has a count error below 3.5 / `m` of all rows.
    The sketch is sized to keep that under a quarter of `min_share`, and the reporting threshold is
    three quarters of `min_share`.
    """
    max_items_tracked = lit(round(16 / min_share))
    top_k = lit(round(2 / min_share))
    partial_sketch = call_function(
        "approx_top_k_accumulate", trim("callsign"), max_items_tracked
    )
    combined_sketch = call_function(
        "approx_top_k_combine", col("sketch"), max_items_tracked
    )
    estimates = call_function("approx_top_k_estimate", col("sketch"), top_k)
    return (
        flights.withColumn("merge_group", spark_partition_id() % _MERGE_GROUPS)
        .groupBy("merge_group")
        .agg(count("*").alias("rows"), partial_sketch.alias("sketch"))
        # Group by a constant: without a key, Spark fails on empty partitions (no sketch to combine).
        .groupBy(lit("all"))
        .agg(F.sum("rows").alias("total_rows"), combined_sketch.alias("sketch"))
        .select(inline(estimates).alias("callsign", "estimated_rows"), "total_rows")
        .filter(col("estimated_rows") >= 0.75 * min_share * col("total_rows"))
    )
