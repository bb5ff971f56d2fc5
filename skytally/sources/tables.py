"""Parquet tables with atomic writes.

The layout is `<table>/<generation>/<label>/`. Spark writes to a hidden staging directory, which is
committed with a single rename: as a new label for an append, or a new generation for an overwrite.
An interrupted job leaves the table unchanged, and a retry can use labels to skip committed writes.
Each table requires a single writer and a file system with atomic directory renames.
"""

import uuid
from collections import deque
from collections.abc import Callable, Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from skytally.operators.picking import max_row_per_key
from skytally.sources.filesystem import Draft, Folder

# Default label for the first write in a generation.
BASE_LABEL = "base"


class Table:
    """A table in the session catalog, created on first use and reopened from its directory."""

    # Number of writes at which `gather_small_files` considers compaction.
    GATHER_AFTER = 32

    def __init__(self, name: str, folder: Folder, schema: StructType):
        self.name = name
        self.schema = schema
        self._spark = folder.spark
        self._folder = folder
        self._own_generations: deque[Draft] = deque()
        self._register()

    @property
    def generation(self) -> int:
        """The current generation number, incremented on each overwrite."""
        return max(map(int, self._folder.names()), default=0)

    @property
    def location(self) -> Folder:
        """The directory of the current generation."""
        return self._generation_folder(self.generation)

    def labels(self) -> list[str]:
        """Return the labels of the writes in the current generation."""
        return self.location.names()

    def holds(self, label: str) -> bool:
        """Return whether the current generation contains a write with this label."""
        return (self.location / label).exists()

    def read(self, labels: Collection[str] | None = None) -> DataFrame:
        """Return the current rows, optionally limited to the writes with the given labels."""
        location = self.location.path
        paths = (
            [location]
            if labels is None
            else [f"{location}/{label}" for label in labels]
        )
        reader = self._spark.read.schema(self.schema).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(*paths)

    def append(self, df: DataFrame, label: str | None = None) -> None:
        """Append rows without deduplicating. Reusing a label is a no-op."""
        target = self.location / (label or f"append-{uuid.uuid4().hex}")
        if target.exists():
            return
        with self._folder.draft() as staging_dir:
            self._write(df, staging_dir)
            staging_dir.publish_as(target)
        self._spark.catalog.refreshTable(self.name)

    def replace(self, df: DataFrame, label: str = BASE_LABEL) -> None:
        """Overwrite the table with `df`, which may be derived from the table itself.

        The highest label is carried over, so the latest numbered write still counts as committed.
        The previous generation is retained for in-flight readers. Older generations are deleted
        if this instance wrote them, and are otherwise listed by `superseded`.
        """
        target = self._generation_folder(self.generation + 1)
        with self._folder.draft() as staging_dir:
            self._write(df, staging_dir / label)
            (staging_dir / max(self.labels(), default=label)).create()
            staging_dir.publish_as(target)
        self._point_catalog_at(target)
        self._own_generations.append(staging_dir)
        if len(self._own_generations) > 2:
            self._own_generations.popleft().discard()

    def upsert(
        self, df: DataFrame, keys: Sequence[str], label: str = BASE_LABEL
    ) -> None:
        """Upsert rows by key. This rewrites the whole table, so avoid it for large tables."""
        existing_df = self.read().withColumn("is_new", lit(False))
        combined_df = existing_df.unionByName(
            df.select(*self.schema.names, lit(True).alias("is_new"))
        )
        self.replace(max_row_per_key(combined_df, keys, "is_new"), label)

    def gather_small_files(self) -> None:
        """Compact small files after many appends. This is a full rewrite, unfit for large tables."""
        if len(self.labels()) >= self.GATHER_AFTER and self.has_doubled():
            self.replace(self.read().hint("rebalance"))

    def has_doubled(self) -> bool:
        """Return whether the table is at least twice the size of its base write, or has none.

        Compacting only after the size doubles keeps the total rewrite cost linear.
        """
        location = self.location
        base_dir = location / BASE_LABEL
        return (
            not base_dir.exists()
            or location.size_in_bytes() >= 2 * base_dir.size_in_bytes()
        )

    def superseded(self) -> list[str]:
        """Return the paths of earlier generations, which their owner may delete to free space."""
        return [f"{self._folder.path}/{name}" for name in self._folder.names()[:-1]]

    def _generation_folder(self, generation: int) -> Folder:
        return self._folder / f"{generation:010d}"

    def _write(self, df: DataFrame, folder: Folder) -> None:
        typed_cols = [col(field.name).cast(field.dataType) for field in self.schema]
        df.select(*typed_cols).write.parquet(folder.path)

    def _register(self) -> None:
        location = self.location
        location.create()
        if self._spark.catalog.tableExists(self.name):
            self._point_catalog_at(location)
        else:
            self._spark.sql(
                f"CREATE TABLE IF NOT EXISTS {self.name} ({self.schema.toNullable().toDDL()}) "
                "USING parquet OPTIONS (recursiveFileLookup true) LOCATION {path}",
                path=location.path,
            )

    def _point_catalog_at(self, location: Folder) -> None:
        self._spark.sql(
            f"ALTER TABLE {self.name} SET LOCATION {{path}}", path=location.path
        )


class KeyedTable:
    """A large merge-on-read table with one row per key, where upserts write only changed rows.

    Upserts are appended to a log, and reads return the latest entry for each key. Deletes are
    stored as permanent tombstones, so an older entry that arrives late cannot undo them.
    A catalog view exposes the current rows to SQL clients.
    """

    # Number of batches between checks for log compaction.
    COMPACT_AFTER = 16

    def __init__(
        self, name: str, folder: Folder, schema: StructType, keys: Sequence[str]
    ):
        self.schema = schema
        self.keys = keys
        metadata_fields = [
            StructField("sequence", LongType()),
            StructField("deleted", BooleanType()),
        ]
        self.log = Table(f"{name}_log", folder, StructType([*schema, *metadata_fields]))
        folder.spark.sql(f"""CREATE OR REPLACE VIEW {name} AS
            SELECT {", ".join(f"newest.{column}" for column in schema.names)}
            FROM (SELECT max_by(struct(*), sequence) AS newest
                  FROM {self.log.name} GROUP BY {", ".join(keys)})
            WHERE NOT newest.deleted""")

    def read(
        self, log_filter: Callable[[DataFrame], DataFrame] | None = None
    ) -> DataFrame:
        """Return the current rows.

        `log_filter` is applied to the log before the shuffle. If it keeps an entry, it must keep
        all later entries for the same key.
        """
        return (
            self._newest(log_filter).filter(~col("deleted")).select(*self.schema.names)
        )

    def holds_batch(self, batch_id: int) -> bool:
        """Return whether the stream's latest batch was already committed before a restart."""
        return self.log.holds(_format_batch_label(batch_id))

    def upsert(
        self,
        df: DataFrame,
        batch_id: int,
        sequence: Column | None = None,
        deleted: Column | None = None,
    ) -> None:
        """Write one row or tombstone per key. Replaying the latest batch is a no-op.

        The entry with the highest `sequence` takes precedence. `sequence` defaults to `batch_id`.
        """
        if self.holds_batch(batch_id):
            return
        entries_df = df.select(
            *self.schema.names,
            (lit(batch_id) if sequence is None else sequence).alias("sequence"),
            (lit(False) if deleted is None else deleted).alias("deleted"),
        )
        if batch_id and batch_id % self.COMPACT_AFTER == 0 and self.log.has_doubled():
            self.log.replace(self._newest())
        self.log.append(entries_df, _format_batch_label(batch_id))

    def _newest(
        self, log_filter: Callable[[DataFrame], DataFrame] | None = None
    ) -> DataFrame:
        entries_df = log_filter(self.log.read()) if log_filter else self.log.read()
        is_single_write = len(self.log.labels()) <= 1
        return (
            entries_df
            if is_single_write
            else max_row_per_key(entries_df, self.keys, "sequence")
        )


def _format_batch_label(batch_id: int) -> str:
    return f"batch-{batch_id:010d}"
