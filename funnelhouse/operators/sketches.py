"""Aggregation with mergeable sketches."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

_MERGE_BUCKETS = 1024


def aggregate_sketches(
    df: DataFrame, keys: Sequence[str], sketch: Column, merge: Callable[[str], Column]
) -> DataFrame:
    """Compute each group's row `count` and merged `sketch` using a two-stage aggregation.

    Each input partition produces one sketch per group. Merging them all in one task would become
    a bottleneck as the table grows, so they are first merged within a fixed number of buckets.
    """
    return (
        df.withColumn("_lane", spark_partition_id() % _MERGE_BUCKETS)
        .groupBy(*keys, "_lane")
        .agg(count("*").alias("count"), sketch.alias("sketch"))
        .groupBy(*keys)
        .agg(F.sum("count").alias("count"), merge("sketch").alias("sketch"))
    )
