"""The declared schemas of everything that is landed, stored or published.

Nothing is inferred from the data, so empty and all-null inputs behave like any other.
All times are epoch seconds.
"""

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)


def _build_schema(**types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


# One aircraft seen in one poll. The timestamp is the poll's, shared by all of its rows.
FLIGHTS = _build_schema(
    id=StringType(),
    icao24=StringType(),
    callsign=StringType(),
    origin_country=StringType(),
    longitude=DoubleType(),
    latitude=DoubleType(),
    velocity=DoubleType(),
    on_ground=BooleanType(),
    timestamp=LongType(),
)

# The same, from a second receiver network that numbers its rows.
RELAY_FLIGHTS = StructType([StructField("id", LongType()), *FLIGHTS[1:]])

# What was observed, as opposed to the key that it is stored under.
OBSERVED_COLUMNS = tuple(name for name in FLIGHTS.names if name != "id")

# One request to the aircraft-state API with its raw response.
SNAPSHOTS = _build_schema(
    snapshot_id=LongType(),
    fetched_at=LongType(),
    status_code=IntegerType(),
    body=StringType(),
)

# One delivered record of the change feed: a document before and after the change.
CHANGES = _build_schema(
    change_id=LongType(), received_at=LongType(), old_val=FLIGHTS, new_val=FLIGHTS
)

# One line of a text dump of a schemaless store.
DUMP_LINES = _build_schema(line_id=LongType(), doc=StringType())

REJECTS = _build_schema(
    snapshot_id=LongType(), reason=StringType(), body_preview=StringType()
)

LOAD_COUNTS = _build_schema(
    snapshot_id=LongType(),
    timestamp=LongType(),
    loaded=LongType(),
    skipped=LongType(),
    beyond_cap=LongType(),
)

# A ledger of responses, with the number of the load that took each one in.
LOADS = StructType([*LOAD_COUNTS, *_build_schema(load=LongType())])

MERGED_RECORDS = _build_schema(id=StringType(), change_id=LongType())

# What the summary needs of a document's last change.
SUMMARY_CHANGES = StructType(
    [
        *MERGED_RECORDS,
        *_build_schema(
            deleted=BooleanType(), origin_country=StringType(), velocity=DoubleType()
        ),
    ]
)

QUARANTINE_SCHEMA = _build_schema(
    line_id=LongType(), reason=StringType(), doc=StringType()
)

SUMMARY_SCHEMA = _build_schema(
    origin_country=StringType(), total_flights=LongType(), avg_speed=DoubleType()
)

# The summary of all countries, with each one's count before the last changes that altered it.
RUNNING_SUMMARY_SCHEMA = _build_schema(
    origin_country=StringType(),
    total_before=LongType(),
    total_flights=LongType(),
    avg_speed=DoubleType(),
)

TREND_SCHEMA = _build_schema(hour_slot=StringType(), flights_per_hour=LongType())

LIVE_COUNTS_SCHEMA = _build_schema(
    origin_country=StringType(), observations=LongType(), place=IntegerType()
)

LIVE_FORECAST_SCHEMA = _build_schema(
    hour_index=LongType(), observations=LongType(), prediction=DoubleType()
)

POSITIONS_SCHEMA = _build_schema(latitude=DoubleType(), longitude=DoubleType())

RECENT_RECORDS_SCHEMA = StructType(
    [*_build_schema(place=IntegerType(), change_id=LongType()), *FLIGHTS]
)

REPLICA_SCHEMA = StructType([*FLIGHTS, *_build_schema(change_id=LongType())])

SESSIONS_SCHEMA = _build_schema(
    icao24=StringType(),
    first_seen=LongType(),
    last_seen=LongType(),
    observations=LongType(),
    airborne_observations=LongType(),
)

# Counts and a sum instead of a mean, so that totals can be added to each other.
SPEED_TOTALS_SCHEMA = _build_schema(
    observations=LongType(), speed_rows=LongType(), speed_sum=DoubleType()
)

WINDOW_TOTALS_SCHEMA = StructType(
    [
        *_build_schema(window_start=LongType(), origin_country=StringType()),
        *SPEED_TOTALS_SCHEMA,
    ]
)

EXPIRED_TOTALS_SCHEMA = StructType(
    [
        *_build_schema(hour_slot=StringType(), origin_country=StringType()),
        *SPEED_TOTALS_SCHEMA,
    ]
)

# The same totals for each folder of the observations table.
WRITE_TOTALS_SCHEMA = StructType(
    [*_build_schema(write=StringType(), day=StringType()), *EXPIRED_TOTALS_SCHEMA]
)


class MissingColumnError(ValueError):
    """An input lacks a column that the job cannot do without."""


def require_columns(
    rows: DataFrame, *names: str, source: str = "the input"
) -> DataFrame:
    """Return `rows` if it has all the named columns. Fails at once, without running a job."""
    missing = [name for name in names if name not in rows.columns]
    if missing:
        raise MissingColumnError(f"{source} has no column {', '.join(missing)}")
    return rows
