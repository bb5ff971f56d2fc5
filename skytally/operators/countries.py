"""Traffic statistics by country of registration.

A "flight" here is one observation: an aircraft seen in six polls counts six times, even on the
ground. Country names are matched exactly. Observations are always aggregated before ranking, so
each task emits one row even for a skewed country and the ranking windows see one row per country.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    ceil,
    col,
    count,
    count_distinct,
    datediff,
    desc,
    explode,
    floor,
    grouping,
    lag,
    lit,
    min_by,
    row_number,
    sequence,
    stddev_samp,
    struct,
    trim,
    when,
)

from skytally.functions.clock import HOUR, POLL_INTERVAL, utc_day
from skytally.functions.numbers import floor_to_multiple
from skytally.functions.speeds import (
    merge_speed_total_aggs,
    avg_speed,
    speed_total_aggs,
)
from skytally.functions.text import UNKNOWN_CALLSIGN
from skytally.operators.cleaning import filter_finite_velocity, filter_has_timestamp
from skytally.operators.quantiles import values_at_ranks
from skytally.sources.scratch import materialize_lookup_table

# Number of entries in the published rankings.
TOP_COUNT = 10

_QUARTILES = {"q1_speed": 0.25, "median_speed": 0.5, "q3_speed": 0.75}


def country_rank_order(count_col: str = "total_flights") -> list[Column]:
    """Return the sort order for country rankings: count descending, then name with nulls last."""
    return [desc(count_col), asc_nulls_last("origin_country")]


def with_country_rank(
    countries: DataFrame, count_col: str, *partition_cols: str
) -> DataFrame:
    """Add a 1-based `place` rank, highest count first, to a table with one row per country."""
    rank_window = Window.partitionBy(*partition_cols).orderBy(
        *country_rank_order(count_col)
    )
    return countries.withColumn("place", row_number().over(rank_window))


def country_summary(flights: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Return the count and mean of finite speeds per country. Null countries form one group."""
    return (
        filter_finite_velocity(flights)
        .groupBy(*group_cols, "origin_country")
        .agg(count("*").alias("total_flights"), avg("velocity").alias("avg_speed"))
    )


def get_top_countries(summary: DataFrame, k: int = TOP_COUNT) -> DataFrame:
    """Return the top `k` rows of a country summary in rank order."""
    return summary.orderBy(*country_rank_order()).limit(k)


def top_countries(flights: DataFrame, k: int = TOP_COUNT) -> DataFrame:
    """Return the `k` countries with the most observations, along with their mean speeds."""
    return get_top_countries(country_summary(flights), k)


def country_counts(flights: DataFrame) -> DataFrame:
    """Count observations per non-null country for the live view, regardless of speed."""
    with_country = flights.filter(col("origin_country").isNotNull())
    return with_country.groupBy("origin_country").agg(count("*").alias("observations"))


def rank_country_counts(counts: DataFrame) -> DataFrame:
    """Add a `place` rank to the output of `country_counts` and sort by it."""
    return with_country_rank(counts, "observations").orderBy("place")


def daily_top_countries(flights: DataFrame, k: int = TOP_COUNT) -> DataFrame:
    """Return the top `k` countries per UTC day, with their traffic share and previous-day rank."""
    daily = country_summary(filter_has_timestamp(flights), utc_day().alias("day"))
    country_window = Window.partitionBy("origin_country").orderBy("day")
    seen_yesterday = datediff("day", lag("day").over(country_window)) == 1
    day_total = F.sum("total_flights").over(Window.partitionBy("day"))
    return (
        with_country_rank(daily, "total_flights", "day")
        .withColumn("share", col("total_flights") / day_total)
        .select(
            "day",
            "place",
            "origin_country",
            "total_flights",
            "avg_speed",
            "share",
            when(seen_yesterday, lag("place").over(country_window)).alias(
                "previous_place"
            ),
        )
        .filter(col("place") <= k)
    )


def sliding_window_totals(
    flights: DataFrame, length: int = HOUR, step: int = POLL_INTERVAL
) -> DataFrame:
    """Compute speed totals per non-null country in `length`-second windows sliding by `step`.

    Rows are pre-aggregated into one pane per step, so only pane totals are exploded into windows.
    """
    if length % step:
        raise ValueError("a window's length must be a multiple of its step")
    window_starts = sequence(col("pane") - (length - step), "pane", lit(step))
    return (
        filter_has_timestamp(flights)
        .filter(col("origin_country").isNotNull())
        .groupBy(floor_to_multiple("timestamp", step).alias("pane"), "origin_country")
        .agg(*speed_total_aggs())
        .withColumn("window_start", explode(window_starts))
        .groupBy("window_start", "origin_country")
        .agg(*merge_speed_total_aggs())
    )


def traffic_cube(flights: DataFrame) -> DataFrame:
    """Compute observations, aircraft and mean speed over a cube of country, day and ground state.

    Rows are pre-aggregated per aircraft and day before being expanded into the eight grouping sets.
    """
    grouping_flags = {
        "origin_country": "by_country",
        "day": "by_day",
        "on_ground": "by_ground",
    }
    per_aircraft = (
        flights.withColumn("day", utc_day())
        .groupBy(*grouping_flags, "icao24")
        .agg(*speed_total_aggs())
    )
    return (
        per_aircraft.cube(*grouping_flags)
        .agg(
            *(
                (grouping(name) == 0).alias(flag)
                for name, flag in grouping_flags.items()
            ),
            count_distinct("icao24").alias("aircraft"),
            *merge_speed_total_aggs(),
        )
        .select(
            *grouping_flags.values(),
            *grouping_flags,
            "observations",
            "aircraft",
            avg_speed(),
        )
    )


def speed_distribution(flights: DataFrame) -> DataFrame:
    """Compute summary statistics and exact quartiles of finite speeds per country and ground state."""
    keys = ["origin_country", "on_ground"]
    speeds = filter_finite_velocity(flights)

    ranks, quartile_cols = {}, []
    for name, quantile in _QUARTILES.items():
        position = quantile * (col("size") - 1) + 1
        ranks[f"{name}_below"], ranks[f"{name}_above"] = floor(position), ceil(position)
        lower = col(f"{name}_below")
        upper = col(f"{name}_above")
        quartile_cols.append(
            (lower + (position - floor(position)) * (upper - lower)).alias(name)
        )

    # A struct makes the join key null-safe: structs compare equal even with null fields.
    join_key = struct(*keys).alias("group")
    quartiles = values_at_ranks(speeds, keys, "velocity", ranks).select(
        join_key, *quartile_cols
    )
    stats = speeds.groupBy(*keys).agg(
        count("*").alias("observations"),
        avg("velocity").alias("avg_speed"),
        stddev_samp("velocity").alias("stddev_speed"),
        F.min("velocity").alias("min_speed"),
        F.max("velocity").alias("max_speed"),
    )
    metric_cols = [
        "observations",
        "avg_speed",
        "stddev_speed",
        "min_speed",
        *_QUARTILES,
        "max_speed",
    ]
    return (
        stats.select("*", join_key).join(quartiles, "group").select(*keys, *metric_cols)
    )


def busiest_aircraft(flights: DataFrame, k: int = TOP_COUNT) -> DataFrame:
    """Return each country's `k` most observed aircraft, with active days and most common callsign.

    Each task keeps only its local top `k` per country before the ranking shuffle. Active days and
    callsigns are then computed only for the top-ranked aircraft.
    """
    keys = ["origin_country", "icao24"]
    identified = flights.filter(
        col("origin_country").isNotNull() & col("icao24").isNotNull()
    )
    rank_window = Window.partitionBy("origin_country").orderBy(
        desc("observations"), "icao24"
    )
    top_aircraft = (
        identified.groupBy(*keys)
        .agg(count("*").alias("observations"))
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= k)
    )
    aircraft_cols = ["origin_country", "place", "icao24", "observations"]
    callsign = trim("callsign")
    observations = identified.join(
        materialize_lookup_table(top_aircraft, "busiest-aircraft"), keys
    ).select(
        *aircraft_cols,
        utc_day().alias("day"),
        when(~callsign.isin("", UNKNOWN_CALLSIGN), callsign).alias("callsign"),
    )
    counts = observations.groupingSets(
        [[*aircraft_cols, "day"], [*aircraft_cols, "callsign"]],
        *aircraft_cols,
        "day",
        "callsign",
    ).agg(count("*").alias("uses"))
    callsign_order = when(col("callsign").isNotNull(), struct(-col("uses"), "callsign"))
    return counts.groupBy(*aircraft_cols).agg(
        count("day").alias("active_days"),
        min_by("callsign", callsign_order).alias("usual_callsign"),
    )
