"""API response ingestion queries: end-to-end jobs, followed by their individual steps."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col

from skytally.functions import text
from skytally.functions.json_values import get_array_element, cast_json_value
from skytally.operators import responses
from skytally.plans.collector import collect_responses
from skytally.queries._inputs import (
    create_empty_store,
    snapshots,
    create_store_with_flights,
)
from skytally.queries._sql import OBSERVED_COLUMN_LIST, RESPONSE_CTES
from skytally.schemas import FLIGHTS, OBSERVED_COLUMNS
from skytally.sources.tables import BASE_LABEL


def collect_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw responses into an empty table, quarantining invalid ones."""
    store = create_empty_store(spark)
    collect_responses(store, snapshots(spark, data_dir))
    return store.flights.read()


COLLECT_SNAPSHOTS_SQL = f"WITH {RESPONSE_CTES} SELECT * FROM incoming"


def merge_new_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert only observations not already in the table. Inserted rows have a null `stored_id`."""
    store = create_store_with_flights(spark, data_dir)
    collect_responses(store, snapshots(spark, data_dir), skip_copies=True)
    (load_label,) = store.loads.labels()
    existing_df = store.flights.read(BASE_LABEL).withColumnRenamed("id", "stored_id")
    inserted_df = store.flights.read(load_label).select(*OBSERVED_COLUMNS)
    return existing_df.unionByName(inserted_df, allowMissingColumns=True)


MERGE_NEW_OBSERVATIONS_SQL = f"""
WITH {RESPONSE_CTES}
SELECT id AS stored_id, {OBSERVED_COLUMN_LIST} FROM flights
UNION ALL
SELECT NULL, * FROM (SELECT {OBSERVED_COLUMN_LIST} FROM incoming EXCEPT SELECT {OBSERVED_COLUMN_LIST} FROM flights)
"""


def rejected_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write responses that fail validation to the rejects table, with the rejection reason."""
    store = create_empty_store(spark)
    store.rejects.replace(
        responses.rejected(_read_validated_responses(spark, data_dir))
    )
    return store.rejects.read()


REJECTED_SNAPSHOTS_SQL = f"""
WITH {RESPONSE_CTES}
SELECT snapshot_id, reason, if(reason = 'bad_json', left(body, 300), NULL) AS body_preview
FROM verdicts WHERE reason IS NOT NULL
"""


def snapshot_load_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the loaded, empty and over-limit state entries in each valid response."""
    return responses.load_counts(_read_validated_responses(spark, data_dir))


SNAPSHOT_LOAD_COUNTS_SQL = f"""
WITH {RESPONSE_CTES}
SELECT snapshot_id, timestamp, loaded, skipped, beyond_cap FROM verdicts WHERE reason IS NULL
"""


def normalize_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the raw responses into observations without writing to the store."""
    return responses.normalize_snapshots(snapshots(spark, data_dir))


NORMALIZE_SNAPSHOTS_SQL = COLLECT_SNAPSHOTS_SQL


def read_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw responses with an explicit schema."""
    return snapshots(spark, data_dir)


READ_SNAPSHOTS_SQL = "SELECT * FROM snapshots"


def filter_ok_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the responses with HTTP status 200."""
    return responses.filter_ok_responses(snapshots(spark, data_dir))


FILTER_OK_RESPONSES_SQL = "SELECT * FROM snapshots WHERE status_code = 200"


def parse_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parse status and state entry count of each HTTP 200 response."""
    states_col = col("payload.states")
    return responses.parse_snapshots(filter_ok_responses(spark, data_dir)).select(
        "snapshot_id",
        col("payload").isNotNull().alias("parsed"),
        array_size(states_col).alias("entries"),
    )


PARSE_SNAPSHOTS_SQL = f"""
WITH {RESPONSE_CTES}
SELECT snapshot_id, parsed,
       if(states_type = 'ARRAY', json_array_length(document, '$.states'), NULL)::INT AS entries
FROM bodies WHERE status_code = 200
"""


def snapshot_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each parsed response's timestamp and entry count, using defaults for missing keys."""
    parsed_df = responses.parse_snapshots(snapshots(spark, data_dir))
    return responses.apply_snapshot_defaults(
        parsed_df.filter(col("payload").isNotNull())
    ).select("snapshot_id", "timestamp", array_size("states").alias("entries"))


SNAPSHOT_DEFAULTS_SQL = f"""
WITH {RESPONSE_CTES}
SELECT snapshot_id, timestamp,
       if(states_type = 'NULL', NULL, coalesce(json_array_length(document, '$.states'), 0))::INT
           AS entries
FROM bodies WHERE status_code = 200 AND parsed
"""


def reject_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each response's rejection reason, or null if it is valid."""
    return _read_validated_responses(spark, data_dir).select("snapshot_id", "reason")


REJECT_SNAPSHOTS_SQL = f"WITH {RESPONSE_CTES} SELECT snapshot_id, reason FROM verdicts"


def body_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a truncated preview of each response body."""
    preview_col = text.body_preview("body").alias("body_preview")
    return snapshots(spark, data_dir).select("snapshot_id", preview_col)


BODY_PREVIEW_SQL = "SELECT snapshot_id, left(body, 300) AS body_preview FROM snapshots"


def explode_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each valid response's entries, up to the entry limit, and flag the state vectors."""
    is_vector = responses.is_vector(col("state")).alias("is_vector")
    return _read_state_entries(spark, data_dir).select(
        "snapshot_id", "position", is_vector
    )


EXPLODE_STATES_SQL = f"""
WITH {RESPONSE_CTES}
SELECT snapshot_id, position, is_vector FROM entries JOIN verdicts USING (snapshot_id)
WHERE reason IS NULL AND within_cap
"""


def drop_empty_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter out null and empty state entries."""
    return responses.drop_empty_states(_read_state_entries(spark, data_dir)).select(
        "snapshot_id", "position"
    )


DROP_EMPTY_STATES_SQL = (
    f"SELECT snapshot_id, position FROM ({EXPLODE_STATES_SQL}) WHERE is_vector"
)


def project_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each state vector to a typed observation, keeping `snapshot_id` and `position`."""
    vectors_df = responses.drop_empty_states(_read_state_entries(spark, data_dir))
    return responses.project_states(vectors_df, "snapshot_id", "position")


PROJECT_STATES_SQL = f"""
WITH {RESPONSE_CTES}
SELECT *, split_part(id, ':', 1)::BIGINT AS snapshot_id, split_part(id, ':', 2)::INT AS position
FROM incoming
"""


def default_callsign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each state vector's callsign before and after applying the default."""
    callsign_element = get_array_element(
        col("state"), responses.STATE_FIELD_INDEXES["callsign"]
    )
    raw_callsign = cast_json_value(callsign_element, FLIGHTS["callsign"].dataType)
    return (
        responses.drop_empty_states(_read_state_entries(spark, data_dir))
        .select("snapshot_id", "position", raw_callsign.alias("sent"))
        .withColumn("callsign", text.default_callsign("sent"))
    )


DEFAULT_CALLSIGN_SQL = f"""
WITH {RESPONSE_CTES}
SELECT snapshot_id, position, state ->> 1 AS sent, if(sent <> '', sent, 'UNKNOWN') AS callsign
FROM entries JOIN verdicts USING (snapshot_id) WHERE reason IS NULL AND within_cap AND is_vector
"""


def _read_validated_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return responses.validate_responses(snapshots(spark, data_dir))


def _read_state_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return responses.explode_states(
        responses.filter_accepted(_read_validated_responses(spark, data_dir))
    )
