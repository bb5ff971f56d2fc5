"""The observations table: append-only Parquet files partitioned by write and UTC day.

The layout is `write=<number>-<label>/kind=<kind>/day=<day>/`, and each write is committed with a
single rename. A write adds rows and may supersede days, which hides the rows that earlier writes
stored for those days. Newly ingested rows have kind `new`, and rows carried over from superseded
days have kind `kept`. Streaming consumers read the `new` directories, which are never moved.
The table requires a single writer and a file system with atomic directory renames.
"""

import uuid
from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit

from skytally.functions.clock import utc_day
from skytally.schemas import FLIGHTS
from skytally.sources.filesystem import Folder
from skytally.sources.landed import stream_files
from skytally.sources.tables import Table

NULL_DAY_PARTITION = "untimed"

# Holds an empty marker directory for each day that a write supersedes. Spark's readers skip it.
_SUPERSEDES_COL = "_supersedes"


def day_partition_expr() -> Column:
    """Return the expression for an observation's `day` partition value."""
    return coalesce(utc_day().cast("string"), lit(NULL_DAY_PARTITION)).alias("day")


class ObservationTable:
    """The stored observations. A catalog view exposes the current rows to SQL clients."""

    def __init__(self, name: str, folder: Folder):
        self.name = name
        self._spark = folder.spark
        self._folder = folder
        folder.create()
        if not all(entry.startswith("write=") for entry in folder.names()):
            raise ValueError(
                f"{folder.path} holds something other than an observations table"
            )
        self._spark.sql(f"DROP TABLE IF EXISTS {name}_files")
        self._spark.sql(
            f"CREATE TABLE {name}_files ({FLIGHTS.toDDL()}) "
            "USING parquet OPTIONS (recursiveFileLookup true) LOCATION {path}",
            path=folder.path,
        )
        self._define_view()

    def writes(self) -> list[str]:
        """Return the names of all writes, which sort in commit order."""
        return [name.removeprefix("write=") for name in self._folder.names()]

    def labels(self) -> list[str]:
        """Return the labels of all writes in commit order."""
        return [write.partition("-")[2] for write in self.writes()]

    def read(self, label: str | None = None) -> DataFrame:
        """Return the current rows, optionally limited to the write with the given label."""
        df = self.read_partitioned()
        if label:
            df = df.filter(col("write") == self.writes()[self.labels().index(label)])
        return df.select(*FLIGHTS.names)

    def read_partitioned(self) -> DataFrame:
        """Return the current rows with their partition columns, for partition pruning."""
        schema = f"{FLIGHTS.toDDL()}, write string, kind string, day string"
        return (
            self._spark.read.schema(schema)
            .parquet(self._folder.path)
            .filter(self.is_current())
        )

    def is_current(self) -> str:
        """Return a SQL predicate on `write` and `day` that excludes superseded partitions."""
        map_args = ", ".join(
            f"'{day}', '{write}'" for day, write in self._current_since().items()
        )
        return (
            f"write >= coalesce(try_element_at(map({map_args}), day), '')"
            if map_args
            else "true"
        )

    def stream(self) -> DataFrame:
        """Stream each inserted or corrected row once, starting from the table's first write."""
        path = self._folder.path
        new_rows_glob = "write=*/kind=new"
        return stream_files(self._spark, path, FLIGHTS, subfolders=new_rows_glob)

    def append(self, df: DataFrame, label: str | None = None) -> None:
        """Append rows without deduplicating. Reusing a label is a no-op."""
        self.rewrite(label or f"append-{uuid.uuid4().hex}", new=df)

    def rewrite(
        self, label: str, days: Collection[str] = (), **dfs_by_kind: DataFrame
    ) -> None:
        """Atomically supersede `days` and add the rows passed as `new` and `kept`."""
        labels = self.labels()
        if label in labels:
            return
        with self._folder.draft() as staging_dir:
            staging_dir.create()
            for kind, df in dfs_by_kind.items():
                typed_cols = [col(field.name).cast(field.dataType) for field in FLIGHTS]
                # Rebalance to coalesce small day partitions into one file and split skewed ones.
                rebalanced_df = df.select(*typed_cols, day_partition_expr()).hint(
                    "rebalance", "day"
                )
                rebalanced_df.write.partitionBy("day").parquet(
                    f"{staging_dir.path}/kind={kind}"
                )
            for day in days:
                (staging_dir / _SUPERSEDES_COL / day).create()
            staging_dir.publish_as(self._folder / f"write={len(labels):010d}-{label}")
        self._spark.catalog.refreshTable(f"{self.name}_files")
        if days:
            self._define_view()

    def committed(self, metadata_table: Table) -> DataFrame:
        """Return the rows of `metadata_table` whose write labels are committed in this table."""
        return metadata_table.read(set(metadata_table.labels()) & set(self.labels()))

    def superseded(self) -> list[str]:
        """List superseded partition paths, safe to delete once all consumers are past them."""
        min_write_by_day = self._current_since()
        return [
            f"{self._folder.path}/{write}/{kind}/{day}"
            for write, kind, day in self._folder.find("write=*/kind=*/day=*")
            if write.removeprefix("write=")
            < min_write_by_day.get(day.removeprefix("day="), "")
        ]

    def _current_since(self) -> dict[str, str]:
        """Map each superseded day to the number of the latest write that superseded it."""
        markers = self._folder.find(f"write=*/{_SUPERSEDES_COL}/*")
        return {
            day: write.removeprefix("write=").partition("-")[0]
            for write, _, day in markers
        }

    def _define_view(self) -> None:
        path_regex = "/write=([^/]+)/[^/]+/day=([^/]+)/[^/]+$"
        self._spark.sql(f"""CREATE OR REPLACE VIEW {self.name} AS
            SELECT {", ".join(FLIGHTS.names)}
            FROM (SELECT *, regexp_extract(_metadata.file_path, '{path_regex}', 1) AS write,
                         regexp_extract(_metadata.file_path, '{path_regex}', 2) AS day
                  FROM {self.name}_files)
            WHERE {self.is_current()}""")
