"""Materialize intermediate results to shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from skytally.sources.filesystem import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Broadcast thresholds: the maximum Parquet size in bytes and the maximum row count.
BROADCAST_BYTES = 16 * 2**20
BROADCAST_ROWS = 1_000_000

_scratch_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """A fresh path in the shared folder that `spark.checkpoint.dir` names."""
    return f"{_scratch_scope.get() or _get_scratch_root(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch tables created inside the block on exit.

    Write results before leaving the block, since a lazy DataFrame may still depend on those tables.
    """
    with Folder(spark, _get_scratch_root(spark)).draft() as scope_dir:
        token = _scratch_scope.set(scope_dir.path)
        try:
            yield
        finally:
            _scratch_scope.reset(token)


def _get_scratch_root(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to a temp directory in local mode only."""
    shared_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if shared_dir:
        return shared_dir.rstrip("/")
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    return _get_local_temp_dir().name


@cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="skytally-", ignore_cleanup_errors=True)


def materialize(
    df: DataFrame, prefix: str, compression: str | None = None
) -> DataFrame:
    """Write `df` to a scratch table and read it back, truncating its lineage."""
    return _write(df, new_scratch_path(df.sparkSession, prefix), compression)


def materialize_lookup_table(df: DataFrame, prefix: str) -> DataFrame:
    """Materialize the smaller side of a join and broadcast it if it is within the thresholds.

    Larger tables fall back to a shuffle join, where adaptive query execution handles skewed keys.
    """
    folder = Folder(df.sparkSession, new_scratch_path(df.sparkSession, prefix))
    lookup_df = _write(df, folder.path)
    can_broadcast = (
        folder.size_in_bytes() <= BROADCAST_BYTES
        and lookup_df.coalesce(1).count() <= BROADCAST_ROWS
    )
    return broadcast(lookup_df) if can_broadcast else lookup_df


def _write(df: DataFrame, path: str, compression: str | None = None) -> DataFrame:
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)
