"""The database for one deployment: its tables, exported files and streaming checkpoints."""

import re
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from skytally import schemas
from skytally.sources.filesystem import Folder
from skytally.sources.observations import ObservationTable
from skytally.sources.tables import KeyedTable, Table

DEFAULT_DATABASE = "skytally"


class Store:
    """Access to all data that the jobs persist under one root directory.

    The database and its tables are created on first use. The store can be reopened from the root
    directory alone, so it does not require a persistent metastore.
    """

    def __init__(
        self, spark: SparkSession, root: str, database: str = DEFAULT_DATABASE
    ):
        if not re.fullmatch(r"[A-Za-z]\w*", database, re.ASCII):
            raise ValueError(f"{database!r} is no valid database name")
        self.spark = spark
        self.database = database
        self.root = Folder(spark, root).absolute()
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {{root}}",
            root=self.root.path,
        )

    def path(self, name: str) -> str:
        """Return the path of a file or directory in the store."""
        return f"{self.root.path}/{name}"

    def checkpoint(self, stream_name: str) -> str:
        """Return a stream's checkpoint location, stored alongside the tables that depend on it."""
        return self.path(f"checkpoints/{stream_name}")

    def has_table(self, name: str) -> bool:
        """Return whether a table exists, without creating it."""
        return (self.root / name).exists()

    def table(self, name: str, schema: StructType) -> Table:
        """Open a table, creating it if it does not exist."""
        return Table(f"{self.database}.{name}", self.root / name, schema)

    def keyed_table(
        self, name: str, schema: StructType, keys: Sequence[str]
    ) -> KeyedTable:
        """Open a table optimized for frequent upserts, creating it if it does not exist."""
        return KeyedTable(f"{self.database}.{name}", self.root / name, schema, keys)

    def save(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table with `df` and return the rows read back from it."""
        table = self.table(name, df.schema)
        table.replace(df)
        return table.read()

    @cached_property
    def flights(self) -> ObservationTable:
        """The observations table."""
        return ObservationTable(f"{self.database}.flights", self.root / "flights")

    @cached_property
    def merged_records(self) -> Table:
        """The change records applied by each merge."""
        return self.table("merged_records", schemas.MERGED_RECORDS)

    @cached_property
    def loads(self) -> Table:
        """All loaded responses, with their row counts."""
        return self.table("loads", schemas.LOADS)

    @cached_property
    def rejects(self) -> Table:
        """All responses that failed to load, with the rejection reason."""
        return self.table("rejects", schemas.REJECTS)

    @cached_property
    def imported_flights(self) -> Table:
        """The documents from the most recently imported dump."""
        return self.table("imported_flights", schemas.FLIGHTS)

    @cached_property
    def quarantine(self) -> Table:
        """Invalid lines from the most recently imported dump, with the rejection reason."""
        return self.table("quarantine", schemas.QUARANTINE_SCHEMA)

    @cached_property
    def expired_totals(self) -> Table:
        """Aggregated totals for observations past the retention period."""
        return self.table("expired_totals", schemas.EXPIRED_TOTALS_SCHEMA)

    @cached_property
    def summary(self) -> Table:
        """The ten busiest countries with their mean speeds."""
        return self.table("summary", schemas.SUMMARY_SCHEMA)

    @cached_property
    def country_summary(self) -> Table:
        """The incrementally maintained summary of all countries."""
        return self.table("country_summary", schemas.RUNNING_SUMMARY_SCHEMA)

    @cached_property
    def trend(self) -> Table:
        """The number of observations per hour."""
        return self.table("trend", schemas.TREND_SCHEMA)

    @property
    def summary_csv(self) -> str:
        return self.path("summary.csv")

    @property
    def trend_csv(self) -> str:
        return self.path("trend.csv")
