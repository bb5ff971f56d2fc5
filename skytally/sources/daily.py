"""Observation storage partitioned by UTC day."""

from collections.abc import Collection

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, isnull
from pyspark.sql.types import DateType, StructField, StructType

from skytally.functions.clock import utc_day
from skytally.schemas import FLIGHTS
from skytally.sources.filesystem import Folder

# A UTC date such as '2024-10-14', or None for rows with a null timestamp.
Day = str | None

_SCHEMA = StructType([*FLIGHTS, StructField("day", DateType())])


class DayPartitionedTable:
    """A Parquet table partitioned by `day`. Rows without a timestamp go to the null partition."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self.path = path
        Folder(spark, path).create()

    def read(self, days: Collection[Day] | None = None) -> DataFrame:
        """Read the table with its `day` column, pruning partitions to `days` if given."""
        df = self._spark.read.schema(_SCHEMA).parquet(self.path)
        if days is None:
            return df
        day_filter = col("day").cast("string").isin(set(days) - {None})
        return df.filter(day_filter | isnull("day") if None in days else day_filter)

    def append(self, flights_df: DataFrame) -> None:
        """Append rows to their day partitions."""
        self._writer(flights_df).mode("append").parquet(self.path)

    def replace_days(self, flights_df: DataFrame) -> None:
        """Overwrite the day partitions present in `flights_df`, leaving all others untouched."""
        writer = self._writer(flights_df).option("partitionOverwriteMode", "dynamic")
        writer.mode("overwrite").parquet(self.path)

    @staticmethod
    def _writer(flights_df: DataFrame) -> DataFrameWriter:
        # Rebalancing coalesces a small partition into one file and splits a skewed one across tasks.
        rebalanced_df = flights_df.select(*FLIGHTS.names, utc_day().alias("day")).hint(
            "rebalance", "day"
        )
        return rebalanced_df.sortWithinPartitions("day", "timestamp").write.partitionBy(
            "day"
        )


def count_rows_by_day(flights_df: DataFrame) -> dict[Day, int]:
    """Return the row count for each UTC day in `flights_df`."""
    counts_df = flights_df.groupBy(utc_day().alias("day")).count()
    return dict(counts_df.select(col("day").cast("string"), "count").collect())
