"""Range operations on time spans and the points inside them, using a sweep line per key.

A span has the columns `start` and `end`, both inclusive; a point has `time`. A range join between
spans and points grows quadratically for a key with many of both. Instead, span boundaries are
unioned with the points into one timeline, so the work stays linear.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, when

from funnelhouse.operators.merging import union_all
from funnelhouse.operators.sequences import (
    max_before,
    next_value,
    previous_value,
    with_running_aggregates,
    sum_before,
)
from funnelhouse.sources.scratch import materialize

# Sort order for equal timestamps: span starts, then points, then span ends.
_OPENS, _POINT, _CLOSES = -1, 0, 1


def _build_timeline(spans: DataFrame, points: DataFrame) -> DataFrame:
    boundaries = spans.selectExpr(
        "*", f"stack(2, start, {_OPENS}, end, {_CLOSES}) AS (time, _side)"
    )
    return union_all(
        [boundaries.drop("start", "end"), points.withColumn("_side", lit(_POINT))]
    )


def summarize_points(
    spans: DataFrame, points: DataFrame, key: str, value_col: str
) -> DataFrame:
    """Return each span's count of same-key `points` inside it, and their `first` and `last` value.

    Points are ordered by time and then by `value_col`. A span is identified by its columns other
    than `start` and `end`. Both inputs are read several times and should be materialized.
    """
    side = col("_side")
    running_df = with_running_aggregates(
        _build_timeline(spans, points.select(key, "time", value_col)),
        [key],
        ["time", "_side", value_col],
        _seen=sum_before((side == _POINT).cast("int")),
        _previous=previous_value(value_col),
        _next=next_value(value_col),
    )
    point_count = F.sum(side * col("_seen"))
    return (
        running_df.filter(side != _POINT)
        .groupBy(*spans.drop("start", "end").columns)
        .agg(
            point_count.alias("points"),
            when(point_count > 0, F.max(when(side == _OPENS, col("_next")))).alias(
                "first"
            ),
            when(point_count > 0, F.max(when(side == _CLOSES, col("_previous")))).alias(
                "last"
            ),
        )
    )


def sum_covering_spans(
    spans: DataFrame, points: DataFrame, key: str, weight_cols: Sequence[str]
) -> DataFrame:
    """For each point, sum `weight_cols` over the same-key spans that contain it.

    Weights are added and later subtracted, so use integers or decimals to avoid rounding errors.
    Both inputs are read several times and should be materialized.
    """
    running_sums = {
        f"_{weight}": sum_before(-col("_side") * col(weight)) for weight in weight_cols
    }
    timeline = _build_timeline(spans.select(key, "start", "end", *weight_cols), points)
    return (
        with_running_aggregates(timeline, [key], ["time", "_side"], **running_sums)
        .filter(col("_side") == _POINT)
        .select(
            *points.columns,
            *(col(f"_{weight}").alias(weight) for weight in weight_cols),
        )
    )


def merge_spans(
    spans: DataFrame, key: str, max_gap: Column, sum_cols: Sequence[str]
) -> DataFrame:
    """Merge each key's spans that overlap or are at most `max_gap` apart, summing `sum_cols`."""
    agg_exprs = [
        F.max("end").alias("end"),
        *(F.sum(column).alias(column) for column in sum_cols),
    ]
    by_start_df = materialize(spans.groupBy(key, "start").agg(*agg_exprs))
    max_end_df = with_running_aggregates(
        by_start_df, [key], ["start"], _reach=max_before("end")
    )
    is_new_group = isnull("_reach") | (col("start") > col("_reach") + max_gap)
    flagged_df = materialize(
        max_end_df.withColumn("_opening", when(is_new_group, col("start")))
    )
    return (
        with_running_aggregates(
            flagged_df, [key], ["start"], _opened=previous_value("_opening")
        )
        .groupBy(key, coalesce("_opening", "_opened").alias("start"))
        .agg(*agg_exprs)
    )
