"""File operations that Spark's writers do not provide, for any Hadoop file system."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class Folder:
    """A directory on a Hadoop file system. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._hadoop_path = _hadoop_path(spark, self.path)
        self._files = self._hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._files.exists(self._hadoop_path)

    def is_file(self) -> bool:
        return self._files.getFileStatus(self._hadoop_path).isFile()

    def create(self) -> None:
        self._files.mkdirs(self._hadoop_path)

    def names(self) -> list[str]:
        """Return the sorted entry names, excluding those that Spark's readers treat as hidden."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName()
            for status in self._files.listStatus(self._hadoop_path)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def find(self, pattern: str) -> list[list[str]]:
        """Return the sorted relative paths matching a glob pattern, each split into components."""
        matches = (
            self._files.globStatus(_hadoop_path(self.spark, f"{self.path}/{pattern}"))
            or []
        )
        depth = pattern.count("/") + 1
        return sorted(
            status.getPath().toString().split("/")[-depth:] for status in matches
        )

    def size_in_bytes(self) -> int:
        return self._files.getContentSummary(self._hadoop_path).getLength()

    def absolute(self) -> "Folder":
        """Return this directory with a fully qualified path, including the scheme."""
        return Folder(
            self.spark, self._files.makeQualified(self._hadoop_path).toString()
        )

    @contextmanager
    def draft(self) -> Iterator["Draft"]:
        """Yield a hidden staging subdirectory that is deleted on exit unless it was published."""
        staging_dir = Draft(self)
        try:
            yield staging_dir
        finally:
            if not staging_dir.published:
                staging_dir.discard()


class Draft(Folder):
    """A uniquely named staging directory owned by this run. No other `Folder` can be deleted."""

    def __init__(self, parent: Folder):
        super().__init__(parent.spark, f"{parent.path}/_draft-{uuid.uuid4().hex}")
        self.published = False

    def publish_as(self, target: Folder) -> None:
        """Atomically rename the directory to `target`, so readers never see a partial write."""
        if target.exists():
            raise FileExistsError(f"another writer has already published {target.path}")
        if not self._files.rename(self._hadoop_path, target._hadoop_path):
            raise OSError(f"could not rename {self.path} to {target.path}")
        self.path, self._hadoop_path, self.published = (
            target.path,
            target._hadoop_path,
            True,
        )

    def publish_file(self, name: str, target: str) -> None:
        """Move the staged file `name` to `target`, overwriting any existing file."""
        hadoop_fs = self.spark._jvm.org.apache.hadoop.fs
        overwrite = self.spark.sparkContext._gateway.new_array(
            hadoop_fs.Options.Rename, 1
        )
        overwrite[0] = hadoop_fs.Options.Rename.OVERWRITE
        context = hadoop_fs.FileContext.getFileContext(
            self._files.getUri(), self._files.getConf()
        )
        context.rename(
            (self / name)._hadoop_path, _hadoop_path(self.spark, target), overwrite
        )

    def discard(self) -> None:
        self._files.delete(self._hadoop_path, True)


def _hadoop_path(spark: SparkSession, path: str):
    return getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
