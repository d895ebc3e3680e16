"""Shuffle billions of small integer records without Spark's per-row overhead.

Each task sorts its records by target shard and packs them into one row (a shuffle block) per
shard. Spark shuffles the blocks, and the receiving task unpacks them into NumPy columns. A shard's
input depends only on the records, not on how they were batched, so retries are safe.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from funnelhouse.llm.arrays import (
    compress_with_outliers,
    decompress_mostly_small,
    split_by_weight,
    find_run_offsets,
    mix_hash64,
    sum_by_key,
    to_list_array,
)
from funnelhouse.llm.words import to_strings, utf8_bytes

SHUFFLE_BLOCK_SCHEMA = "shard int, channel int, records int, columns array<binary>"

_MAX_BATCH_RECORDS = 1 << 19

Columns = Sequence[np.ndarray]


class Channel(NamedTuple):
    """A record type with `width` int64 columns. Channels are delivered by ascending `number`."""

    number: int
    width: int
    compressed: bool = False

    def send(self, shards: np.ndarray, *columns: np.ndarray) -> pa.RecordBatch:
        """Serialize records into one shuffle block per shard, preserving order within a block."""
        order = np.argsort(shards, kind="stable")
        offsets = find_run_offsets(shards[order])
        n_blocks = len(offsets) - 1
        packed = pa.concat_arrays(
            [self._pack(column[order], offsets) for column in columns]
        )
        block_major_indices = (
            np.arange(n_blocks * self.width).reshape(self.width, n_blocks).T.ravel()
        )
        return pa.record_batch(
            {
                "shard": shards[order[offsets[:-1]]].astype(np.int32),
                "channel": np.full(n_blocks, self.number, np.int32),
                "records": np.diff(offsets).astype(np.int32),
                "columns": to_list_array(
                    packed.take(block_major_indices),
                    np.arange(n_blocks + 1) * self.width,
                ),
            }
        )

    def _pack(self, values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
        values = values.astype(np.int64, copy=False)
        if self.compressed:
            packed = [
                compress_with_outliers(values[start:end])
                for start, end in pairwise(offsets)
            ]
            return pa.array(packed, pa.binary())
        return to_strings(values.view(np.uint8), 8 * offsets).view(pa.binary())

    def carries(self, batch: pa.RecordBatch) -> bool:
        """Return whether a batch from `group_by_shard` belongs to this channel."""
        return batch["channel"][0].as_py() == self.number

    def read(self, *batches: pa.RecordBatch) -> list[np.ndarray]:
        """Deserialize shuffle blocks into one NumPy array per column."""
        column_chunks = [[np.empty(0, np.int64)] for _ in range(self.width)]
        for batch in batches:
            for i, chunks in enumerate(column_chunks):
                packed = pc.list_element(batch["columns"], i)
                if self.compressed:
                    chunks.extend(map(decompress_mostly_small, packed.to_pylist()))
                else:
                    chunks.append(utf8_bytes(packed)[0].view(np.int64))
        return [np.concatenate(chunks) for chunks in column_chunks]

    def fold(
        self, batches: Iterable[pa.RecordBatch], combine: Callable[..., Columns]
    ) -> Columns:
        """Aggregate all records incrementally with `combine` to bound memory use for hot keys."""
        combined = self.read()
        pending = []
        n_pending_records = 0
        for batch in batches:
            pending.append(self.read(batch))
            n_pending_records += len(pending[-1][0])
            if n_pending_records > max(len(combined[0]), _MAX_BATCH_RECORDS):
                combined = combine(*map(np.concatenate, zip(combined, *pending)))
                pending, n_pending_records = [], 0
        return (
            combine(*map(np.concatenate, zip(combined, *pending)))
            if pending
            else combined
        )


def shard_count(spark: SparkSession, total_size: int, target_shard_size: int) -> int:
    """Return the number of shards needed to meet the target size, with at least one per core."""
    return max(
        spark.sparkContext.defaultParallelism, math.ceil(total_size / target_shard_size)
    )


def hash_to_shard(keys: np.ndarray, shards: int) -> np.ndarray:
    """Hash keys to evenly distributed shard ids."""
    return (mix_hash64(keys) % np.uint64(shards)).astype(np.min_scalar_type(shards))


def deliver(blocks_df: DataFrame, shards: int) -> DataFrame:
    """Repartition shuffle blocks into one partition per shard, sorted by channel."""
    return blocks_df.repartitionById(shards, col("shard")).sortWithinPartitions(
        "shard", "channel"
    )


def group_by_shard(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[Iterator[pa.RecordBatch]]:
    """Group shuffle blocks by shard, in single-channel batches with a bounded record count."""

    def split_batches() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shard_channel_keys = (
                batch["shard"].to_numpy().astype(np.int64) << 32
                | batch["channel"].to_numpy()
            )
            for run in (
                batch[start:end]
                for start, end in pairwise(find_run_offsets(shard_channel_keys))
            ):
                for row_slice in split_by_weight(
                    run["records"].to_numpy(), _MAX_BATCH_RECORDS
                ):
                    yield run[row_slice]

    return (
        shard_batches
        for _, shard_batches in groupby(
            split_batches(), lambda batch: batch["shard"][0].as_py()
        )
    )


def total_by_key(
    blocks_df: DataFrame, channel: Channel, shards: int, names: list[str]
) -> DataFrame:
    """Sum records by their shard key (the first column), returning rows with columns `names`."""

    def aggregate_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard_batches in group_by_shard(batches):
            yield pa.record_batch(list(channel.fold(shard_batches, sum_by_key)), names)

    return deliver(blocks_df, shards).mapInArrow(
        aggregate_shards, ", ".join(f"{name} bigint" for name in names)
    )
