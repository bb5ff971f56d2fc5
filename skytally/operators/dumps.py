"""Parse, deduplicate and audit JSON Lines dumps from a schemaless store."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    posexplode_outer,
    when,
)

from skytally.functions.columns import evaluate_once
from skytally.functions.json_values import (
    allow_duplicate_keys,
    json_type,
    parse_object_as_map,
    parse_object,
    cast_json_value,
)
from skytally.operators.picking import max_row_per_key
from skytally.schemas import FLIGHTS
from skytally.sources.scratch import materialize

# Reasons for quarantining a line.
BLANK_LINE = "blank_line"
INVALID_JSON_OBJECT = "no_json_object"
MISSING_STRING_ID = "no_text_id"


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each line into a typed observation. Invalid lines get a `reason` and keep their `doc`.

    Only top-level keys that exactly match a column name are read. A value of the wrong type
    becomes null without affecting the other values on the line.
    """
    allow_duplicate_keys(lines.sparkSession)
    variant_fields = ", ".join(f"{name}: variant" for name in FLIGHTS.names)
    document = col("document")
    reason = (
        when(col("id").isNotNull(), None)
        .when(document.isNotNull(), MISSING_STRING_ID)
        .when(col("doc").rlike(r"\S"), INVALID_JSON_OBJECT)
        .otherwise(BLANK_LINE)
    )
    parsed = parse_object(col("doc"), variant_fields)
    typed_cols = {
        field.name: cast_json_value(document[field.name], field.dataType)
        for field in FLIGHTS
    }
    return (
        lines.withColumn("document", evaluate_once(parsed))
        .withColumns(typed_cols)
        .select(
            "line_id",
            *FLIGHTS.names,
            reason.alias("reason"),
            when(col("id").isNull(), col("doc")).alias("doc"),
        )
    )


def get_latest_documents(parsed: DataFrame) -> DataFrame:
    """Deduplicate overlapping dumps by id, keeping the entire row from the last valid line."""
    valid_rows = parsed.filter(col("reason").isNull()).select("line_id", *FLIGHTS.names)
    return max_row_per_key(valid_rows, ["id"], "line_id").drop("line_id")


def schema_audit(lines: DataFrame) -> DataFrame:
    """Report the count and share of documents containing each top-level key and JSON type."""
    allow_duplicate_keys(lines.sparkSession)
    entries = (
        lines.withColumn("fields", evaluate_once(parse_object_as_map(col("doc"))))
        .filter(col("fields").isNotNull())
        .select(
            "line_id", posexplode_outer("fields").alias("position", "field", "value")
        )
    )
    # Every document has exactly one first entry, so the same pass also counts the documents.
    field_counts = materialize(
        entries.groupBy("field", json_type(col("value")).alias("json_type")).agg(
            count("*").alias("documents"),
            F.min("line_id").alias("first_line_id"),
            count_if(coalesce("position", lit(0)) == 0).alias("first_entries"),
        ),
        "schema-audit",
    )
    share = col("documents") / field_counts.agg(F.sum("first_entries")).scalar()
    return field_counts.filter(col("field").isNotNull()).select(
        "field", "json_type", "documents", share.alias("share"), "first_line_id"
    )
