"""CSV exports for the dashboard and JSON Lines exports for downstream systems."""

import logging
import posixpath
from collections.abc import Sequence
from fnmatch import fnmatch

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.types import StringType, StructField, StructType

from skytally.operators.cleaning import nullify_non_finite
from skytally.sources.filesystem import Folder

log = logging.getLogger(__name__)

# Standard CSV: quotes are escaped by doubling, and leading and trailing whitespace is preserved.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


class UnreadableFileError(ValueError):
    """Raised when a file exists but cannot be parsed with the expected schema."""


def write_csv(
    df: DataFrame,
    path: str,
    order_by: Sequence[Column | str],
    columns: Sequence[str] = ("*",),
) -> None:
    """Overwrite the single CSV file at `path` with the `columns` of `df`, sorted by `order_by`.

    A single task writes the file, so use this for aggregated results, not raw observations.
    The existing file stays in place until the new one is complete.
    """
    parent_dir = Folder(df.sparkSession, posixpath.dirname(path) or ".")
    with parent_dir.draft() as staging_dir:
        sorted_df = df.repartition(1).sortWithinPartitions(*order_by).select(*columns)
        sorted_df.write.options(**_CSV_OPTIONS).csv(staging_dir.path)
        (part_file,) = staging_dir.names()
        staging_dir.publish_file(part_file, path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read and validate a published CSV file, matching its header to `schema` by column name.

    Columns missing from the file are omitted, so the caller can decide whether they are required.
    CSV does not distinguish empty strings from nulls, so both are read as null.
    """
    if not Folder(spark, path).exists():
        raise FileNotFoundError(f"{path} does not exist; run the analysis first")

    def load(file_schema: StructType | None) -> DataFrame:
        reader = spark.read.options(**_CSV_OPTIONS, multiLine=True, mode="FAILFAST")
        return reader.csv(path, schema=file_schema)

    def resolve_field(name: str) -> StructField:
        return schema[name] if name in schema.names else StructField(name, StringType())

    try:
        header = load(None).columns
        matched_columns = [name for name in schema.names if name in header]
        df = load(StructType([resolve_field(name) for name in header])).select(
            *matched_columns
        )
        # Counting each column forces Spark to parse every value now instead of in a later job.
        row_count = df.agg(
            count("*"), *(count(name) for name in matched_columns)
        ).first()[0]
    except (PySparkException, Py4JJavaError) as error:
        raise UnreadableFileError(
            f"{path} is no CSV file of {schema.simpleString()}"
        ) from error
    log.info("Read %d rows from %s", row_count, path)
    return df


def write_json_lines(df: DataFrame, path: str) -> None:
    """Export strictly valid JSON Lines. JSON has no NaN or infinity, so they are written as null.

    Overwrites a previous export at `path`. Raises `FileExistsError` if the directory contains
    anything else.
    """
    if any(
        not fnmatch(name, "part-*.json")
        for name in Folder(df.sparkSession, path).names()
    ):
        raise FileExistsError(f"{path} holds something other than an earlier export")
    nullify_non_finite(df).write.mode("overwrite").option(
        "ignoreNullFields", False
    ).json(path)
