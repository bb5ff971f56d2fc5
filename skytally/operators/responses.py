"""Parse, validate and normalize raw aircraft-state API responses into observations.

A body looks like `{"time": 1728864017, "states": [vector, ...]}`, where a vector is a JSON array
of mixed types. Each response is accepted or rejected as a whole. All transformations are
row-wise, so the pipeline needs no shuffle and runs unchanged on a stream.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    concat_ws,
    forall,
    is_variant_null,
    json_object_keys,
    least,
    lit,
    posexplode,
    posexplode_outer,
    size,
    to_json,
    when,
)

from skytally import schemas
from skytally.functions.columns import ColumnOrName, evaluate_once
from skytally.functions.json_values import (
    allow_duplicate_keys,
    get_array_element,
    parse_object,
    cast_json_value,
)
from skytally.functions.text import body_preview, default_callsign

# Maximum number of entries processed per response. Empty entries count towards the limit.
MAX_STATE_ENTRIES = 80_000

# No Spark array can be longer than this, so using it as the cap disables truncation.
UNLIMITED_ENTRIES = 2**31 - 1

# Zero-based indexes of the fields extracted from a state vector.
STATE_FIELD_INDEXES = {
    "icao24": 0,
    "callsign": 1,
    "origin_country": 2,
    "longitude": 5,
    "latitude": 6,
    "on_ground": 8,
    "velocity": 9,
}

# Rejection reasons, in the order they are checked.
HTTP_STATUS = "http_status"
BAD_JSON = "bad_json"
NULL_STATES = "null_states"
SHORT_VECTOR = "short_vector"


def is_vector(entry: Column) -> Column:
    """Check whether a `states` entry is an array long enough to hold all extracted fields."""
    return get_array_element(entry, max(STATE_FIELD_INDEXES.values())).isNotNull()


def _is_empty(entry: Column) -> Column:
    return is_variant_null(entry) | (
        get_array_element(entry, 0).isNull() & (to_json(entry) == "[]")
    )


def _is_ok() -> Column:
    return col("status_code").eqNullSafe(200)


def filter_ok_responses(responses: DataFrame) -> DataFrame:
    """Keep the responses whose HTTP status is exactly 200."""
    return responses.filter(_is_ok())


def parse_snapshots(responses: DataFrame) -> DataFrame:
    """Parse the body into `payload`, a struct of `time` and `states`.

    `payload` is null if the request failed, the body is not a JSON object, or `states` is neither
    an array nor null.
    """
    allow_duplicate_keys(responses.sparkSession)
    body = when(_is_ok(), col("body"))
    payload = parse_object(body, "time: variant, states: array<variant>")
    return responses.withColumn("payload", evaluate_once(payload))


def apply_snapshot_defaults(parsed: DataFrame) -> DataFrame:
    """Add `timestamp` and `states`, defaulting missing keys to the fetch time and an empty array.

    Defaults do not apply to explicit JSON nulls.
    """
    time = col("payload.time")
    states = col("payload.states")
    timestamp = cast_json_value(time, schemas.FLIGHTS["timestamp"].dataType)
    # Listing the keys parses the body again, but only for rows where `states` is null.
    is_states_missing = ~array_contains(json_object_keys("body"), "states")
    return parsed.withColumns(
        {
            "timestamp": when(time.isNull(), col("fetched_at")).otherwise(timestamp),
            "states": coalesce(
                states, when(col("payload").isNotNull() & is_states_missing, array())
            ),
        }
    )


def validate_responses(responses: DataFrame, cap: int = MAX_STATE_ENTRIES) -> DataFrame:
    """Return each response with its rejection `reason`, or its `states` and counts if valid."""
    parsed = apply_snapshot_defaults(parse_snapshots(responses))
    non_vectors = F.filter(F.slice("states", 1, cap), lambda entry: ~is_vector(entry))
    reason = (
        when(~_is_ok(), HTTP_STATUS)
        .when(col("payload").isNull(), BAD_JSON)
        .when(col("states").isNull(), NULL_STATES)
        .when(~forall("others", _is_empty), SHORT_VECTOR)
    )
    capped_size = least(size("states"), lit(cap))
    return (
        parsed.withColumn("others", non_vectors)
        .withColumn("reason", evaluate_once(reason))
        .select(
            *schemas.SNAPSHOTS.names,
            "reason",
            when(col("reason") == BAD_JSON, body_preview("body")).alias("body_preview"),
            "timestamp",
            when(col("reason").isNull(), col("states")).alias("states"),
            (capped_size - size("others")).cast("long").alias("loaded"),
            size("others").cast("long").alias("skipped"),
            (size("states") - capped_size).cast("long").alias("beyond_cap"),
        )
    )


def filter_accepted(validated: DataFrame) -> DataFrame:
    """Keep the responses that passed validation."""
    return validated.filter(col("reason").isNull())


def rejected(validated: DataFrame) -> DataFrame:
    """Return the responses that failed validation, with a preview of each unparseable body."""
    return validated.filter(col("reason").isNotNull()).select(*schemas.REJECTS.names)


def load_counts(validated: DataFrame) -> DataFrame:
    """Return the number of loaded, empty and truncated entries for each accepted response."""
    return filter_accepted(validated).select(*schemas.LOAD_COUNTS.names)


def explode_states(
    validated: DataFrame, cap: int = MAX_STATE_ENTRIES, outer: bool = False
) -> DataFrame:
    """Explode the first `cap` entries into one row per `state`, with its `position`.

    With `outer`, a response without entries yields one row in which both columns are null.
    """
    explode = posexplode_outer if outer else posexplode
    entries = explode(F.slice("states", 1, cap)).alias("position", "state")
    return validated.select("*", entries).drop("body", "states")


def drop_empty_states(entries: DataFrame) -> DataFrame:
    """Drop the entries that are `null` or `[]`."""
    return entries.filter(~_is_empty(col("state")))


def project_states(entries: DataFrame, *extra_cols: ColumnOrName) -> DataFrame:
    """Extract and cast the fields of each state vector to the observation schema.

    The id combines the snapshot id and entry position, so it is stable across task retries.
    """
    raw_fields = {
        name: get_array_element(col("state"), index)
        for name, index in STATE_FIELD_INDEXES.items()
    }
    typed_fields = {
        name: cast_json_value(col(name), schemas.FLIGHTS[name].dataType)
        for name in STATE_FIELD_INDEXES
    }
    return (
        entries.withColumns(raw_fields)
        .withColumns(typed_fields)
        .withColumn("id", concat_ws(":", "snapshot_id", "position"))
        .withColumn("callsign", default_callsign("callsign"))
        .select(*schemas.FLIGHTS.names, *extra_cols)
    )


def normalize_snapshots(
    responses: DataFrame, cap: int = MAX_STATE_ENTRIES
) -> DataFrame:
    """Return the observations of all accepted responses. Duplicate vectors and bodies are kept."""
    accepted = filter_accepted(validate_responses(filter_ok_responses(responses), cap))
    return project_states(drop_empty_states(explode_states(accepted, cap)))


def normalize_with_validation(
    responses: DataFrame, cap: int = MAX_STATE_ENTRIES
) -> DataFrame:
    """Return observations and per-response validation results from one pass over the bodies.

    Rows with `is_observation` match the output of `normalize_snapshots`. Each response has exactly
    one row with `is_verdict`, which can be passed to `rejected` and `load_counts`.
    """
    entries = explode_states(
        validate_responses(responses, cap), cap, outer=True
    ).withColumns(
        {
            "is_observation": is_vector(col("state")),
            "is_verdict": coalesce("position", lit(0)) == 0,
        }
    )
    validation_cols = (*schemas.REJECTS.names, "loaded", "skipped", "beyond_cap")
    output_entries = entries.filter(col("is_observation") | col("is_verdict"))
    return project_states(
        output_entries, "is_observation", "is_verdict", *validation_cols
    )
