"""Top-N selection and deduplication by key.

Spark applies a `row_number() <= n` filter both before and after the shuffle, so a hot key
contributes at most n shuffled rows per input partition.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, desc_nulls_first, row_number

from funnelhouse.functions.columns import ColumnOrName


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[ColumnOrName],
    order_by: Sequence[ColumnOrName],
    places: int,
    rank_column: str = "place",
) -> DataFrame:
    """Return the first `places` rows per key in the given order, ranked from 1."""
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_column, rank).filter(col(rank_column) <= places)


def first_per_key(
    df: DataFrame, keys: Sequence[ColumnOrName], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row per key. `order_by` must break ties for a deterministic result."""
    return top_n_per_key(df, keys, order_by, 1, "_place").drop("_place")


def latest_per_key(
    df: DataFrame, keys: Sequence[ColumnOrName], time_column: str, tiebreaker: str
) -> DataFrame:
    """Return the latest row per key. Null times sort as latest; ties use the max `tiebreaker`."""
    return first_per_key(df, keys, [desc_nulls_first(time_column), desc(tiebreaker)])
