"""Data quality metrics for the completeness, freshness and validity of the collected data."""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collate,
    count_distinct,
    count_if,
    first,
    greatest,
    lead,
    lit,
    max_by,
    min_by,
    sha2,
    trim,
    upper,
    when,
)

from skytally.functions.clock import (
    HOUR,
    MAX_GAP_SECONDS,
    POLL_INTERVAL,
    hour_slot,
    hour_start,
    utc_day,
)
from skytally.functions.numbers import floor_to_multiple, is_finite
from skytally.functions.text import UNKNOWN_CALLSIGN
from skytally.operators.cleaning import filter_has_timestamp, has_position
from skytally.operators.countries import country_rank_order, country_counts
from skytally.operators.quantiles import values_at_ranks
from skytally.operators.responses import HTTP_STATUS, validate_responses
from skytally.operators.trend import poll_counts
from skytally.sources.scratch import materialize

# Inclusive (min, max) bounds on the physically possible values of each measurement.
VALID_RANGES = {
    "latitude": (-90, 90),
    "longitude": (-180, 180),
    "velocity": (0, float("inf")),
}


def count_rows(df: DataFrame, *group_cols: str) -> DataFrame:
    """Count rows as `observations`, grouped by `group_cols` or overall if none are given."""
    return df.groupBy(*group_cols).agg(F.count("*").alias("observations"))


def profile_columns(flights: DataFrame) -> DataFrame:
    """Return null, non-finite, blank, out-of-range and distinct counts, one row per column.

    Each column is scanned separately. This adds no I/O with Parquet, whereas a single aggregation
    with nine distinct counts would expand every row nine times.
    """
    profiles = (_profile_column(flights, name, dtype) for name, dtype in flights.dtypes)
    return reduce(DataFrame.unionByName, profiles)


def _profile_column(flights: DataFrame, name: str, dtype: str) -> DataFrame:
    value, always_false = col(name), lit(False)
    bounds = VALID_RANGES.get(name)
    conditions = {
        "total_rows": lit(True),
        "null_rows": value.isNull(),
        "non_finite_rows": ~is_finite(value) if dtype == "double" else always_false,
        "blank_rows": trim(value) == "" if dtype == "string" else always_false,
        "out_of_range_rows": (
            is_finite(value) & ~value.between(*bounds) if bounds else always_false
        ),
    }
    counts = [
        coalesce(F.sum(when(condition, col("observations"))), lit(0)).alias(metric)
        for metric, condition in conditions.items()
    ]
    return count_rows(flights, name).agg(
        lit(name).alias("column_name"), *counts, F.count(value).alias("distinct_values")
    )


def coverage_by_country(flights: DataFrame) -> DataFrame:
    """Count each country's rows that qualify for the summary, trend, live counts and map."""
    conditions = {
        "in_summary": is_finite("velocity"),
        "in_trend": col("timestamp").isNotNull(),
        "in_live_counts": col("origin_country").isNotNull(),
        "on_map": has_position(),
    }
    conditions["in_all"] = reduce(lambda left, right: left & right, conditions.values())
    return flights.groupBy("origin_country").agg(
        F.count("*").alias("observations"),
        *(count_if(condition).alias(name) for name, condition in conditions.items()),
    )


def country_name_variants(flights: DataFrame) -> DataFrame:
    """Find country names that differ from a more common one only in case, padding or Unicode form.

    Rankings match names exactly, so a variant's `observations` are not counted towards its
    `usual_name`.
    """
    country_window = Window.partitionBy(collate(trim("origin_country"), "UNICODE_CI"))
    frequency_window = country_window.orderBy(*country_rank_order("observations"))
    usual_name = first("origin_country").over(frequency_window)
    return (
        country_counts(flights)
        .select("origin_country", usual_name.alias("usual_name"), "observations")
        .filter(col("origin_country") != col("usual_name"))
    )


def shared_addresses(flights: DataFrame) -> DataFrame:
    """Find ICAO addresses shared by several transponders, based on distinct callsigns per poll.

    A shared address produces tracks with position jumps and is counted as a single aircraft.
    """
    callsign = upper(trim("callsign"))
    is_identified = col("icao24").isNotNull() & ~callsign.isin("", UNKNOWN_CALLSIGN)
    return (
        filter_has_timestamp(flights)
        .filter(is_identified)
        .groupBy("icao24", "timestamp")
        .agg(count_distinct(callsign).alias("senders"))
        .groupBy("icao24")
        .agg(
            F.count("*").alias("polls"),
            count_if(col("senders") > 1).alias("shared_polls"),
            F.max("senders").alias("peak_senders"),
        )
        .filter(col("shared_polls") > 0)
    )


def collector_health(responses: DataFrame) -> DataFrame:
    """Count failed, unusable, loaded and stale (duplicate body) responses per UTC day.

    Bodies are compared by SHA-256 digest to avoid shuffling them. One copy of each body counts as
    the original, on the first day the body was loaded. All other copies are stale.
    """
    reason = col("reason")
    counts = {
        "requests": F.count("*"),
        "http_failures": count_if(reason == HTTP_STATUS),
        "unusable": count_if(reason != HTTP_STATUS),
        "loaded": count_if(reason.isNull()),
        "rows_loaded": F.sum(when(reason.isNull(), col("loaded")).otherwise(0)),
    }
    digest = when(reason.isNull(), sha2("body", 256))
    per_body_and_day = (
        validate_responses(responses)
        .groupBy(utc_day("fetched_at").alias("day"), digest.alias("digest"))
        .agg(*(count.alias(name) for name, count in counts.items()))
        .withColumn("first_day", F.min("day").over(Window.partitionBy("digest")))
    )
    new_body_count = F.count(when(col("day") == col("first_day"), col("digest")))
    return per_body_and_day.groupBy("day").agg(
        *(F.sum(name).alias(name) for name in counts),
        (F.sum("loaded") - new_body_count).alias("stale"),
    )


def find_outages(
    flights: DataFrame, max_gap_seconds: int = MAX_GAP_SECONDS
) -> DataFrame:
    """Find pairs of consecutive polls that are more than `max_gap_seconds` apart.

    Such a gap cannot fit inside a time bucket of that length, so only the first and last poll of
    each bucket are sorted: 48 rows per day by default, regardless of the polling rate.
    """
    periods = (
        poll_counts(flights)
        .groupBy(floor_to_multiple("timestamp", max_gap_seconds).alias("period"))
        .agg(
            F.min("timestamp").alias("first_poll"),
            F.max("timestamp").alias("last_poll"),
            min_by("observations", "timestamp").alias("first_rows"),
            max_by("observations", "timestamp").alias("rows_before"),
        )
    )
    period_window = Window.orderBy("period")
    next_poll = lead("first_poll").over(period_window)
    hours_apart = ((hour_start(next_poll) - hour_start("last_poll")) / HOUR).cast(
        "long"
    )
    return periods.select(
        "last_poll",
        next_poll.alias("next_poll"),
        (next_poll - col("last_poll")).alias("gap_seconds"),
        greatest(hours_apart - 1, lit(0)).alias("empty_hours"),
        "rows_before",
        lead("first_rows").over(period_window).alias("rows_after"),
    ).filter(col("gap_seconds") > max_gap_seconds)


def compute_feed_delay(changes: DataFrame) -> DataFrame:
    """Compute the change feed latency of new observations, in seconds, per arrival hour.

    Updates are excluded because their timestamp is the observation time, not the modification
    time. A record is late if its delay exceeds one polling interval.
    """
    inserts = changes.filter(
        col("old_val").isNull() & col("new_val.timestamp").isNotNull()
    )
    deduplicated = inserts.select(
        "change_id",
        hour_start("received_at").alias("hour"),
        (col("received_at") - col("new_val.timestamp")).alias("delay"),
    ).distinct()
    delays = materialize(deduplicated.drop("change_id"), "feed-delays")

    size = col("size")
    ranks = {"median_delay": ceil(size / 2), "p95_delay": ceil(95 * size / 100)}
    hourly_stats = delays.groupBy("hour").agg(
        F.max("delay").alias("max_delay"),
        count_if(col("delay") > POLL_INTERVAL).alias("late_records"),
    )
    return (
        values_at_ranks(delays, ["hour"], "delay", ranks)
        .join(hourly_stats, "hour")
        .select(
            hour_slot("hour").alias("hour_slot"),
            size.alias("records"),
            *ranks,
            "max_delay",
            "late_records",
        )
    )
