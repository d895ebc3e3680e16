"""Sinks shared by the streaming jobs."""

import json
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from funnelhouse.session import STATE_STORE_DEFAULTS
from funnelhouse.sources.filesystem import read_text
from funnelhouse.sources.scratch import scratch_scope
from funnelhouse.sources.tables import MicroBatch, KeyedTable


def create_checkpointed_writer(stream: DataFrame, output_dir: str) -> DataStreamWriter:
    """Create a stream writer that stores its checkpoint under `output_dir`.

    Defaults to the disk-backed state store if the session has not configured one.
    """
    conf = stream.sparkSession.conf
    for name, value in STATE_STORE_DEFAULTS.items():
        if conf.get(name, None) is None:
            conf.set(name, value)
    return stream.writeStream.option("checkpointLocation", f"{output_dir}/checkpoint")


def for_each_batch(
    stream: DataFrame, output_dir: str, handler: Callable[[DataFrame, MicroBatch], None]
) -> DataStreamWriter:
    """Call `handler` on each micro-batch. It must be idempotent, as the last batch may be replayed."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        metadata = json.loads(
            read_text(stream.sparkSession, f"{output_dir}/checkpoint/metadata")
        )
        with scratch_scope():
            handler(batch_df, MicroBatch(metadata["id"], batch_id))

    return create_checkpointed_writer(stream, output_dir).foreachBatch(process_batch)


def upsert_aggregate_updates(
    aggregate: DataFrame, output_dir: str, table: KeyedTable
) -> DataStreamWriter:
    """Upsert the updated groups of a streaming aggregation into a table after each micro-batch."""

    def upsert_batch(batch_df: DataFrame, _batch: MicroBatch) -> None:
        table.merge(batch_df, check_keys=False)

    return for_each_batch(aggregate, output_dir, upsert_batch).outputMode("update")
