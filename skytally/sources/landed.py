"""Readers for landing zone files: observations, API responses, change records and dumps.

A path may point to a single file or a directory, in Parquet or JSON Lines format.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from skytally import schemas
from skytally.sources.filesystem import Folder

# Approximate size limit per micro-batch when a stream processes a backlog.
MAX_BATCH_BYTES = 256 * 2**30


def read_files(
    spark: SparkSession, path: str, schema: StructType, file_format: str = "parquet"
) -> DataFrame:
    """Read all files currently at `path` as a batch."""
    reader = spark.read.format(file_format).schema(schema).option("mode", "FAILFAST")
    return reader.load(path).select(*schema.names)


def stream_files(
    spark: SparkSession,
    path: str,
    schema: StructType,
    file_format: str = "parquet",
    files_per_batch: int | None = None,
    subfolders: str | None = None,
) -> DataFrame:
    """Read existing and newly arriving files at `path` as a stream.

    Subdirectories are treated as partitions by default. If `subfolders` is set to a glob
    pattern, the matching subdirectories are read recursively instead.
    """
    source = Folder(spark, path)
    if not source.exists():
        raise FileNotFoundError(f"there is nothing to follow at {path}")
    reader = spark.readStream.format(file_format).schema(schema)
    reader = reader.options(mode="FAILFAST", recursiveFileLookup=bool(subfolders))
    # By default Spark skips files over a week older than the newest one, such as restored files.
    reader = reader.option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        reader = reader.option("maxBytesPerTrigger", MAX_BATCH_BYTES)
    if subfolders:
        path = f"{path}/{subfolders}"
    elif source.is_file():
        # The streaming file source rejects a single file path but accepts a glob that matches it.
        parent, separator, file_name = path.rpartition("/")
        path = f"{parent}{separator}{{{file_name}}}"
    return reader.load(path).select(*schema.names)


def read_snapshots(
    spark: SparkSession,
    path: str,
    file_format: str = "parquet",
    streaming: bool = False,
) -> DataFrame:
    """Read raw API responses, one row per request, as a batch or a stream."""
    read_fn = stream_files if streaming else read_files
    return read_fn(spark, path, schemas.SNAPSHOTS, file_format)
