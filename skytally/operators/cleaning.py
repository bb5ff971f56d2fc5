"""Which observations each kind of analysis can use.

The summary needs a finite speed, the trend a timestamp and the map two coordinates. These are
different rows, so their totals need not agree.
"""

import threading

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from skytally.functions.numbers import finite_or_null, is_finite, is_number

# The names under which analysts' SQL finds the cleaned observations.
SPEED_VIEW = "flights_clean"
TIME_VIEW = "flights_time_clean"

_views_lock = threading.Lock()


def filter_finite_velocity(flights: DataFrame) -> DataFrame:
    """Drop null, NaN and infinite speeds. Zero, negative and absurd speeds stay."""
    return flights.filter(is_finite("velocity"))


def filter_has_timestamp(flights: DataFrame) -> DataFrame:
    """Drop observations without a timestamp."""
    return flights.filter(col("timestamp").isNotNull())


def has_position() -> Column:
    """True for rows with both coordinates, whether or not they are in range."""
    return is_number("latitude") & is_number("longitude")


def positions(flights: DataFrame) -> DataFrame:
    """The map's feed: every observed position, with no range check and no deduplication."""
    return flights.filter(has_position()).select("latitude", "longitude")


def nullify_non_finite(rows: DataFrame) -> DataFrame:
    """Turn NaN and the infinities into null in every floating-point column."""
    floating = [name for name, kind in rows.dtypes if kind in ("double", "float")]
    return rows.withColumns({name: finite_or_null(name) for name in floating})


def sql_over_views(flights: DataFrame, statement: str) -> DataFrame:
    """Run a SQL statement that can read `flights_clean` and `flights_time_clean`."""
    # A statement binds its views at once, so they need only be held until it has been analysed.
    with _views_lock:
        filter_finite_velocity(flights).createOrReplaceTempView(SPEED_VIEW)
        filter_has_timestamp(flights).createOrReplaceTempView(TIME_VIEW)
        return flights.sparkSession.sql(statement)
