"""Exact percentiles that, unlike Spark's built-ins, do not collect a group's values in one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, floor, when

from funnelhouse.functions.columns import safe_divide
from funnelhouse.operators.joins import broadcast_if_small, join_skewed
from funnelhouse.operators.sequences import with_running_aggregates, sum_before
from funnelhouse.sources.scratch import materialize


def describe_distribution(
    df: DataFrame, keys: Sequence[str], column: str, percentiles: Mapping[str, float]
) -> DataFrame:
    """Compute the `count`, `mean` and named percentiles per key, ignoring null keys and values.

    Percentile p is linearly interpolated at position p * (count - 1) of the sorted values.
    """
    frequencies = materialize(
        df.dropna(subset=[*keys, column])
        .groupBy(*keys, column)
        .agg(count("*").alias("_copies"))
    )
    totals = frequencies.groupBy(*keys).agg(
        F.sum("_copies").alias("count"),
        safe_divide(F.sum(col(column) * col("_copies")), F.sum("_copies")).alias(
            "mean"
        ),
    )
    ranked = with_running_aggregates(
        frequencies, keys, [column], _before=sum_before("_copies")
    )

    def get_value_at(index: Column) -> Column:
        contains_index = (index - col("_before")).between(0, col("_copies") - 1)
        return F.max(when(contains_index, col(column).cast("double")))

    def interpolate(quantile: float) -> Column:
        position = (col("count") - 1) * quantile
        lower = get_value_at(floor(position))
        upper = get_value_at(ceil(position))
        return lower + (upper - lower) * (position - floor(position))

    return (
        join_skewed(ranked, broadcast_if_small(materialize(totals)), keys)
        .groupBy(*keys, "count", "mean")
        .agg(
            *(
                interpolate(quantile).alias(name)
                for name, quantile in percentiles.items()
            )
        )
    )
