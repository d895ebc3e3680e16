"""Replay stored sources through a streaming job in their original load order."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, when
from pyspark.sql.streaming import DataStreamWriter

from funnelhouse.functions.parsing import is_loaded_before
from funnelhouse.session import run_concurrently
from funnelhouse.sources.filesystem import try_move
from funnelhouse.sources.readers import (
    DELIVERY_PREFIX,
    read_source,
    source_path,
    stream_source,
)
from funnelhouse.sources.scratch import create_scratch_dir, scratch_scope

# Default load-time cutoffs at which a replay restarts its job.
ONE_RESTART = (datetime(2024, 10, 1),)
TWO_RESTARTS = (datetime(2024, 1, 1), *ONE_RESTART)

# Rows that arrive together, keyed by source name.
Delivery = Mapping[str, DataFrame]


def replay(
    spark: SparkSession,
    source_dir: str,
    names: Sequence[str],
    job: Callable[..., DataStreamWriter],
    restart_times: Sequence[datetime] = TWO_RESTARTS,
) -> str:
    """Stream all rows of the named sources through `job(*streams, output_dir)`.

    Rows are copied unchanged to a landing zone: one delivery before each restart, then a final one
    with the remainder. The job processes each delivery and stops. Returns the output directory.
    """
    output_dir = create_scratch_dir(spark)
    with scratch_scope():
        landing = LandingZone(
            spark, split_by_load_time(spark, source_dir, names, restart_times)
        )
        for _ in landing.deliver():
            streams = (stream_source(spark, landing.folder, name) for name in names)
            job(*streams, output_dir).trigger(
                availableNow=True
            ).start().awaitTermination()
    return output_dir


def split_by_load_time(
    spark: SparkSession,
    source_dir: str,
    names: Sequence[str],
    cutoffs: Sequence[datetime],
) -> list[Delivery]:
    """Split the sources into deliveries at the given load-time cutoffs.

    The final delivery holds all remaining rows, including those without a load timestamp.
    """
    cases = (
        when(is_loaded_before("proctime", cutoff), n)
        for n, cutoff in enumerate(cutoffs)
    )
    delivery_index = coalesce(*cases, lit(len(cutoffs)))
    sources = {name: read_source(spark, source_dir, name) for name in names}
    return [
        {name: df.filter(delivery_index == n) for name, df in sources.items()}
        for n in range(len(cutoffs) + 1)
    ]


class LandingZone:
    """A temporary source `folder` that receives staged deliveries one at a time."""

    def __init__(self, spark: SparkSession, deliveries: Sequence[Delivery]):
        self._spark, self._deliveries = spark, deliveries
        self._waiting = create_scratch_dir(spark)
        self.folder = create_scratch_dir(spark)
        writes = (
            partial(df.write.parquet, self._path(self._waiting, name, index))
            for index, delivery in enumerate(deliveries)
            for name, df in delivery.items()
        )
        run_concurrently(spark, *writes)

    def deliver(self) -> Iterator[None]:
        """Move the staged deliveries into the landing zone, yielding after each one."""
        for index, delivery in enumerate(self._deliveries):
            for name in delivery:
                paths = (
                    self._path(root, name, index)
                    for root in (self._waiting, self.folder)
                )
                if not try_move(self._spark, *paths):
                    raise OSError(f"could not deliver {name} to {self.folder}")
            yield

    @staticmethod
    def _path(folder: str, name: str, index: int) -> str:
        return f"{source_path(folder, name)}/{DELIVERY_PREFIX}{index:04d}"
