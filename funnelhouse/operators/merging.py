"""Operators for merging and comparing DataFrames by key."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, struct
from pyspark.sql.types import StructType

from funnelhouse.functions.columns import all_of
from funnelhouse.operators.joins import broadcast_if_small

# Optional boolean column in a change set: true if the row marks its key as deleted.
TOMBSTONE_COLUMN = "_removed"


class DuplicateKeyError(ValueError):
    """Raised when a merge source contains duplicate keys."""

    def __init__(self, keys: Sequence[str], duplicate_count: int):
        super().__init__(
            f"merge refused: the source repeats {duplicate_count} value(s) of '{', '.join(keys)}'"
        )
        self.duplicates = duplicate_count


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the non-null keys that appear in more than one row, with their `count`."""
    return df.dropna(subset=list(keys)).groupBy(*keys).count().filter("count > 1")


def require_unique(df: DataFrame, keys: Sequence[str]) -> None:
    """Raise `DuplicateKeyError` if any non-null key is duplicated."""
    duplicate_count = find_duplicate_keys(df, keys).count()
    if duplicate_count:
        raise DuplicateKeyError(keys, duplicate_count)


def align_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast columns to match `schema`, filling missing columns with null."""
    existing = set(df.columns)
    columns = {
        name: col(name) if name in existing else lit(None) for name in schema.names
    }
    return df.select(*(columns[f.name].cast(f.dataType).alias(f.name) for f in schema))


def merge_layers_by_key(layers: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Upsert the layers in order, keeping each row unless a later layer contains its key.

    Uses one anti-join for any number of layers, with no shuffle if later layers can be broadcast.
    """
    if len(layers) == 1:
        return layers[0]
    layers = [df.withColumn("_layer", lit(index)) for index, df in enumerate(layers)]
    later_keys = union_all(layers[1:]).select(struct(*keys, "_layer").alias("_later"))
    same_key = all_of(col(key) == col(f"_later.{key}") for key in keys)
    superseded = same_key & expr("_layer < _later._layer")
    return (
        union_all(layers)
        .join(broadcast_if_small(later_keys), superseded, "anti")
        .drop("_layer")
    )


def drop_tombstones(df: DataFrame) -> DataFrame:
    """Filter out rows marked as deleted and drop the tombstone column, if present."""
    return (
        df.filter(f"{TOMBSTONE_COLUMN} IS NOT TRUE").drop(TOMBSTONE_COLUMN)
        if TOMBSTONE_COLUMN in df.columns
        else df
    )


def diff_by_key(old_df: DataFrame, new_df: DataFrame, key: str) -> DataFrame:
    """Find the keys whose rows differ between two DataFrames with the same columns.

    Returns the key and the structs `old` and `new`, each null if the key is missing on that side.
    The comparison is null-safe.
    """
    sides = [
        df.select(key, struct(*new_df.columns).alias(side))
        for side, df in (("old", old_df), ("new", new_df))
    ]
    return sides[0].join(sides[1], key, "full").filter("old IS DISTINCT FROM new")
