"""Derive hours, dates and hour labels from epoch seconds.

Only integers and TIMESTAMP_NTZ values are used, so results do not depend on the system or session
time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    convert_timezone,
    date_from_unix_date,
    floor,
    lit,
    pmod,
    substring_index,
    timestamp_add,
    when,
)

from skytally.functions.columns import ColumnOrName, as_column
from skytally.functions.numbers import floor_to_multiple

HOUR = 3_600
DAY = 24 * HOUR
WEEK = 7 * DAY

# Expected number of seconds between polls.
POLL_INTERVAL = 600

# A longer gap ends a track or session and counts as a collector outage.
MAX_GAP_SECONDS = 3 * POLL_INTERVAL

# Spark stores timestamps as 64-bit microsecond counts.
_MAX_EPOCH_SECONDS = (2**63 - 1) // 1_000_000 - DAY


def hour_start(seconds: ColumnOrName = "timestamp") -> Column:
    """Truncate epoch seconds to the start of the UTC hour."""
    return floor_to_multiple(seconds, HOUR)


def hour_of_day(seconds: ColumnOrName) -> Column:
    """Return the UTC hour, from 0 to 23."""
    return floor(pmod(as_column(seconds), lit(DAY)) / HOUR).cast("int")


def utc_day(seconds: ColumnOrName = "timestamp") -> Column:
    """Return the UTC date."""
    return date_from_unix_date((floor_to_multiple(seconds, DAY) / DAY).try_cast("int"))


def weekday(seconds: ColumnOrName) -> Column:
    """Return the UTC day of the week, from 1 for Monday to 7 for Sunday."""
    return F.weekday(utc_day(seconds)) + 1


def to_local_timestamp(seconds: ColumnOrName, zone: Column | str = "UTC") -> Column:
    """Convert epoch seconds to local time in `zone` as TIMESTAMP_NTZ, or null if out of range."""
    seconds = as_column(seconds)
    valid_seconds = when(
        seconds.between(-_MAX_EPOCH_SECONDS, _MAX_EPOCH_SECONDS), seconds
    )
    utc = timestamp_add(
        "SECOND", valid_seconds, lit("1970-01-01").cast("timestamp_ntz")
    )
    return convert_timezone(lit("UTC"), lit(zone), utc)


def hour_slot(
    seconds: ColumnOrName = "timestamp", zone: Column | str = "UTC"
) -> Column:
    """Return the label of the local hour in `zone`, such as '2024-10-14 07:00:00'.

    The time is converted before it is truncated, because some zones have half-hour UTC offsets.
    """
    hour_prefix = substring_index(
        to_local_timestamp(seconds, zone).cast("string"), ":", 1
    )
    return concat(hour_prefix, lit(":00:00"))


def parse_hour_slot(slot: ColumnOrName = "hour_slot") -> Column:
    """Parse an hour label as TIMESTAMP_NTZ, returning null if it is invalid."""
    return as_column(slot).try_cast("timestamp_ntz")
