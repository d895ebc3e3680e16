"""Store intermediate results in the shared checkpoint directory so they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from funnelhouse.sources.filesystem import TemporaryFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scoped_folders: ContextVar[list[TemporaryFolder]] = ContextVar("scoped_folders")


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return the configured checkpoint directory. Only local mode falls back to a temporary one."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="funnelhouse-"))
    return sc.getCheckpointDir()


def create_scratch_dir(spark: SparkSession) -> str:
    """Create a shared directory, deleted when the enclosing `scratch_scope` or application exits."""
    scratch_dir = TemporaryFolder(spark, get_checkpoint_root(spark))
    _scoped_folders.get([]).append(scratch_dir)
    return scratch_dir.location


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the block's scratch directories on exit so they don't accumulate in long sessions.

    DataFrames materialized to those directories cannot be used after the block exits.
    """
    scratch_dirs: list[TemporaryFolder] = []
    token = _scoped_folders.set(scratch_dirs)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for scratch_dir in scratch_dirs:
            scratch_dir.remove()


def materialize(df: DataFrame, location: str | None = None) -> DataFrame:
    """Eagerly write `df` to `location` (a scratch directory by default) and truncate its lineage.

    Parquet is used instead of `checkpoint()` so that downstream reads benefit from column pruning
    and Spark has accurate size statistics when choosing a join strategy.
    """
    location = location or f"{create_scratch_dir(df.sparkSession)}/rows"
    df.write.parquet(location)
    return df.sparkSession.read.schema(df.schema).parquet(location)
