"""Effective-dated lookups, skew joins and time-range joins."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    lit,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
)

from funnelhouse.functions.columns import ColumnOrName
from funnelhouse.functions.times import truncate_to_day, interval, period_index
from funnelhouse.sources.scratch import materialize

# Session config: the maximum on-disk size, in bytes, of a DataFrame that may be broadcast.
MAX_BROADCAST_BYTES_SETTING = "spark.funnelhouse.maxBroadcastBytes"
_MAX_BROADCAST_BYTES = 16 * 1024 * 1024

_BITMAP_WORDS = 1 << 20

# Salting grid sizing: the minimum target row pairs per cell and the approximate cells per task.
_MIN_CELL_PAIRS = 20_000
_CELLS_PER_TASK = 32


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the size estimated from the source files is within the broadcast limit."""
    limit = df.sparkSession.conf.get(
        MAX_BROADCAST_BYTES_SETTING, str(_MAX_BROADCAST_BYTES)
    )
    return int(
        str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    ) <= int(limit)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the DataFrame is small enough; otherwise return it unchanged."""
    return broadcast(df) if is_broadcastable(df) else df


def prefilter_by_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Filter out rows with no match in `keys`, without shuffling `df`.

    If `keys` is too large to broadcast, it is hashed into a fixed-size bitmap instead. This allows
    false positives (about one in seven with ten million keys), so use it only as an optimization.
    """
    if is_broadcastable(keys):
        return df.join(broadcast(keys), keys.columns, "semi")
    key_hash = f"xxhash64({', '.join(keys.columns)})"
    word = f"pmod(shiftright({key_hash}, 6), {_BITMAP_WORDS})"
    bit = f"1L << int({key_hash} & 63)"
    cast_keys = keys.select(
        *(col(key).cast(df.schema[key].dataType) for key in keys.columns)
    )
    bitmap = cast_keys.groupBy(expr(f"{word} AS _word")).agg(
        expr(f"bit_or({bit}) AS _bits")
    )
    is_bit_set = expr(f"_word = {word} AND _bits & ({bit}) <> 0")
    return df.join(broadcast(bitmap), is_bit_set, "semi")


def join_skewed(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join so that adaptive query execution (AQE) can split hot keys across tasks.

    Spark splits a skewed join partition only if both sides come directly from a shuffle and the
    next operator does not rely on the join's partitioning. An adjacent group-by on the join key
    breaks these conditions. Adding a hash of the key to the join keys forces dedicated shuffles.
    """
    key_hash = xxhash64(*keys)
    return (
        left.withColumn("_key_hash", key_hash)
        .join(right.withColumn("_key_hash", key_hash), [*keys, "_key_hash"], how)
        .drop("_key_hash")
    )


def join_many_to_many(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Perform an inner equi-join, salting keys that are frequent on both sides.

    AQE detects skew from input bytes, not output rows. Both sides are therefore counted first, and
    keys that produce too many pairs are salted over a 2D grid. Each left record is hashed to a grid
    row and replicated across the columns, and vice versa for the right. Both inputs are read
    twice, so pass materialized DataFrames.
    """
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tagged_keys = left.selectExpr(*keys, "true AS is_left").union(
        right.selectExpr(*keys, "false")
    )
    hot_key_counts = materialize(
        tagged_keys.dropna()
        .groupBy(*keys)
        .agg(
            expr("double(count_if(is_left)) AS l"),
            expr("double(count_if(!is_left)) AS r"),
        )
        .filter(f"l * r > {_MIN_CELL_PAIRS}")
    )
    if not (num_hot_pairs := hot_key_counts.agg(expr("sum(l * r)")).first()[0]):
        return join_skewed(left, right, keys)

    pairs_per_cell = max(
        _MIN_CELL_PAIRS, math.ceil(num_hot_pairs / (num_partitions * _CELLS_PER_TASK))
    )
    salt_grids = (
        hot_key_counts.withColumn("cells", expr(f"ceil(l * r / {pairs_per_cell})"))
        .filter("cells > 1")
        .withColumn("_rows", expr("least(cells, ceil(sqrt(cells * l / r)))"))
        .selectExpr(*keys, "_rows", "ceil(cells / _rows) AS _columns")
    )

    def add_salt(df: DataFrame, hashed_axis: str, replicated_axis: str) -> DataFrame:
        return (
            join_skewed(df, broadcast_if_small(salt_grids), keys, "left")
            .fillna(1, ["_rows", "_columns"])
            .select(
                *df.columns,
                pmod(xxhash64(*df.columns), col(f"{hashed_axis}s")).alias(hashed_axis),
                explode(sequence(lit(0), col(f"{replicated_axis}s") - 1)).alias(
                    replicated_axis
                ),
            )
            # An explicit partition count prevents AQE from coalescing the small partitions.
            .repartition(num_partitions, *keys, "_row", "_column")
        )

    salted = add_salt(left, "_row", "_column"), add_salt(right, "_column", "_row")
    return salted[0].join(salted[1], [*keys, "_row", "_column"]).drop("_row", "_column")


def lookup(
    df: DataFrame, lookup_df: DataFrame, alias: str, on: Column, how: str = "left"
) -> DataFrame:
    """Join a lookup table, adding each matching row as a struct column named `alias`.

    The join condition references lookup columns as `<alias>.<column>`. Multiple matches duplicate
    the input row, unless `how` is 'semi'.
    """
    struct_df = lookup_df.select(struct("*").alias(alias))
    return df.join(broadcast_if_small(struct_df), on, how)


def is_valid_at(alias: str, timestamp: ColumnOrName) -> Column:
    """Check that the timestamp's date is from `<alias>.dt_start` to `<alias>.dt_end`, inclusive.

    The condition is never true if the timestamp or either bound is null.
    """
    return truncate_to_day(timestamp).between(
        col(f"{alias}.dt_start"), col(f"{alias}.dt_end")
    )


def effective_dated_lookup(
    df: DataFrame,
    master_df: DataFrame,
    alias: str,
    on: Column,
    at: ColumnOrName,
    how: str = "left",
) -> DataFrame:
    """Perform a `lookup` against the effective-dated master records that are valid at time `at`."""
    return lookup(df, master_df, alias, on & is_valid_at(alias, at), how)


def flag_followed_within(
    df: DataFrame,
    follow_ups: DataFrame,
    key: str,
    time_column: str,
    days: int,
    flag_column: str,
) -> DataFrame:
    """Flag rows that have a follow-up with the same key 0 to `days` days later, inclusive.

    Both DataFrames must contain `key` and `time_column`. Time is bucketed into periods of `days`,
    so a row's window spans the end of its period and the start of the next. Checking only the last
    follow-up in that period and the first in the next avoids joining each row to every follow-up.
    """
    period = period_index(time_column, days)
    is_same_period = col("_offset") == 0
    is_next_period = col("_offset") == 1
    bounds = (
        follow_ups.dropna(subset=[key, time_column])
        .select(
            key,
            time_column,
            posexplode(array(period, period - 1)).alias("_offset", "_period"),
        )
        .groupBy(key, "_period")
        .agg(
            F.max(when(is_same_period, col(time_column))).alias("_last_own"),
            F.min(when(is_next_period, col(time_column))).alias("_first_following"),
        )
    )
    has_follow_up = (col("_last_own") >= col(time_column)) | (
        col("_first_following") <= col(time_column) + interval(days=days)
    )
    return join_skewed(
        df.withColumn("_period", period), bounds, [key, "_period"], "left"
    ).select(*df.columns, coalesce(has_follow_up, lit(False)).alias(flag_column))
