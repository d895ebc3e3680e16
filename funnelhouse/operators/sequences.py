"""Running aggregates per key that scale to heavily skewed data.

A standard window sorts all rows of a key in one task. `with_running_aggregates` splits hot keys
into slices of consecutive rows, evaluates the window within each slice, and combines the result
with a one-row summary of the preceding slices. Slice boundaries are sampled from the data, so
slices stay balanced for any distribution over time. The result is exact for any boundaries.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    collect_list,
    desc,
    greatest,
    last,
    least,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from funnelhouse.functions.columns import ColumnOrName, as_column
from funnelhouse.operators.joins import broadcast_if_small, prefilter_by_keys
from funnelhouse.sources.scratch import materialize

# Session config: the minimum target rows per slice. Smaller keys are not worth splitting.
MIN_SLICE_ROWS_SETTING = "spark.funnelhouse.minSliceRows"
_MIN_SLICE_ROWS = 100_000

_SLICES_PER_PARTITION = 16
_MAX_SLICES = 100_000
_SAMPLES_PER_SLICE = 32
_BOUNDARIES_PER_STEP = 20


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over the rows preceding the current row, or following it if `backward`."""

    value: Column
    # Window aggregate over ordered values; also applied to the slice summaries.
    fold: Callable[[Column], Column]
    # Order-independent aggregate over a slice's values and positions.
    summarize: Callable[[Column, Column], Column]
    # Merges the result within a slice with the carry-in from other slices.
    combine: Callable[[Column, Column], Column]
    backward: bool = False

    def over(
        self, values: Column, keys: Sequence[str], order_by: Sequence[str]
    ) -> Column:
        """Aggregate `values` over the key's rows up to, but excluding, the current row."""
        ordering = map(desc, order_by) if self.backward else order_by
        window = Window.partitionBy(*keys).orderBy(*ordering)
        return self.fold(values).over(window.rowsBetween(Window.unboundedPreceding, -1))


def _nearest_value(value: ColumnOrName, backward: bool) -> RunningAggregate:
    nearest = min_by if backward else max_by
    return RunningAggregate(
        as_column(value),
        fold=lambda values: last(values, ignorenulls=True),
        summarize=lambda values, position: nearest(
            values, when(values.isNotNull(), position)
        ),
        combine=coalesce,
        backward=backward,
    )


def previous_value(value: ColumnOrName) -> RunningAggregate:
    """Return the last non-null value before the current row."""
    return _nearest_value(value, backward=False)


def next_value(value: ColumnOrName) -> RunningAggregate:
    """Return the first non-null value after the current row."""
    return _nearest_value(value, backward=True)


def max_before(value: ColumnOrName) -> RunningAggregate:
    """Return the maximum over preceding rows, or null if there are none."""
    return RunningAggregate(
        as_column(value), F.max, lambda values, _: F.max(values), greatest
    )


def running_min(value: ColumnOrName, backward: bool = False) -> RunningAggregate:
    """Return the minimum over preceding rows (following rows if `backward`), or null if none."""
    return RunningAggregate(
        as_column(value), F.min, lambda values, _: F.min(values), least, backward
    )


def sum_before(value: ColumnOrName) -> RunningAggregate:
    """Return the sum over preceding rows, or 0 if there are none."""

    def add(slice_sum: Column, carry_in: Column) -> Column:
        return coalesce(slice_sum, lit(0)) + coalesce(carry_in, lit(0))

    return RunningAggregate(
        as_column(value), F.sum, lambda values, _: F.sum(values), add
    )


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    **measures: RunningAggregate,
) -> DataFrame:
    """Add one running aggregate column per measure, computed per key in ascending `order_by`.

    Rows that tie on `order_by` must not contribute different values. The input is read more than
    once, so pass a materialized DataFrame or a cheap projection of one.
    """
    # The hash acts as a tiebreaker, so a slice boundary can fall between tied rows.
    positioned = rows.withColumn(
        "_position", struct(*order_by, xxhash64(*rows.columns).alias("_tie"))
    )
    boundaries, max_boundaries = _sample_slice_boundaries(positioned, keys)
    if not max_boundaries:
        windowed = {
            name: m.over(m.value, keys, order_by) for name, m in measures.items()
        }
        return rows.withColumns(
            {n: m.combine(windowed[n], lit(None)) for n, m in measures.items()}
        )

    hot_rows = prefilter_by_keys(
        positioned, boundaries.filter("_nth = 1").select(*keys)
    )
    carry_in = materialize(
        _compute_slice_carry_in(
            _with_slice_id(hot_rows, keys, boundaries, max_boundaries), keys, measures
        )
    )
    slice_keys = [*keys, "_slice"]
    return (
        _with_slice_id(positioned, keys, boundaries, max_boundaries)
        .withColumns(
            {n: m.over(m.value, slice_keys, order_by) for n, m in measures.items()}
        )
        .join(broadcast_if_small(carry_in), slice_keys, "left")
        .withColumns(
            {n: m.combine(col(n), col(f"_carried.{n}")) for n, m in measures.items()}
        )
        .select(*rows.columns, *measures)
    )


def _compute_slice_carry_in(
    sliced: DataFrame, keys: Sequence[str], measures: dict[str, RunningAggregate]
) -> DataFrame:
    """Return a `_carried` struct per slice, with each measure aggregated over preceding slices."""
    summaries = sliced.groupBy(*keys, "_slice").agg(
        *(
            m.summarize(m.value, col("_position")).alias(name)
            for name, m in measures.items()
        )
    )
    carry_in = (
        m.over(col(name), keys, ["_slice"]).alias(name) for name, m in measures.items()
    )
    return summaries.select(*keys, "_slice", struct(*carry_in).alias("_carried"))


def _sample_slice_boundaries(
    rows: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame | None, int]:
    """Return each hot key's boundaries (`_cut`, numbered by `_nth`) and the maximum count per key.

    The sample size and boundary count are bounded by `_MAX_SLICES`, regardless of input size.
    Boundaries are materialized so that slice assignment is deterministic across task retries.
    """
    conf = rows.sparkSession.conf
    num_partitions = int(conf.get("spark.sql.shuffle.partitions"))
    row_count = rows.count()
    rows_per_slice = max(
        int(conf.get(MIN_SLICE_ROWS_SETTING, str(_MIN_SLICE_ROWS))),
        math.ceil(row_count / min(num_partitions * _SLICES_PER_PARTITION, _MAX_SLICES)),
    )
    if row_count <= 2 * rows_per_slice:
        return None, 0

    samples_per_slice = min(_SAMPLES_PER_SLICE, rows_per_slice)
    rank = row_number().over(Window.partitionBy(*keys).orderBy("_position"))
    boundaries = materialize(
        rows.sample(samples_per_slice / rows_per_slice, seed=1)
        .withColumn("_place", rank)
        .filter(f"_place % {samples_per_slice} = 0")
        .selectExpr(
            *keys, "_position AS _cut", f"_place DIV {samples_per_slice} AS _nth"
        )
    )
    return boundaries, boundaries.agg(F.max("_nth")).first()[0] or 0


def _with_slice_id(
    rows: DataFrame, keys: Sequence[str], boundaries: DataFrame, max_boundaries: int
) -> DataFrame:
    """Add `_slice`, the number of the key's boundaries at or before the row's `_position`.

    A key can have too many boundaries to join them all to each row, so the search is coarse to
    fine. Each step compares a row with a few evenly spaced boundaries within its current range.
    """
    strides = [1]
    while strides[-1] * _BOUNDARIES_PER_STEP <= max_boundaries:
        strides.append(strides[-1] * _BOUNDARIES_PER_STEP)

    rows = rows.withColumn("_slice", lit(0).cast("bigint"))
    num_preceding = zeroifnull(
        array_size(F.filter("_cuts", lambda boundary: boundary <= col("_position")))
    )
    for stride in reversed(strides):
        range_offset = col("_nth") % (stride * _BOUNDARIES_PER_STEP)
        ranges = (
            boundaries.filter((range_offset > 0) & (range_offset % stride == 0))
            .groupBy(*keys, (col("_nth") - range_offset).alias("_slice"))
            .agg(collect_list("_cut").alias("_cuts"))
        )
        rows = rows.join(broadcast_if_small(ranges), [*keys, "_slice"], "left")
        rows = rows.withColumn("_slice", col("_slice") + stride * num_preceding).drop(
            "_cuts"
        )
    return rows


def join_asof_forward(
    left: DataFrame, right: DataFrame, key: str, time: str, value: str
) -> DataFrame:
    """Forward as-of join each left row to the `value` of the first right row at or after its time.

    Both DataFrames must contain `key` and `time`. If right rows tie on both, the smallest value is
    used. Unmatched left rows are dropped. The inputs are unioned into one timeline rather than
    joined pairwise, so the cost stays linear even when a key has many rows on both sides.
    """
    timeline = (
        left.withColumn("_is_entry", lit(False))
        .unionByName(
            right.select(key, time, value, lit(True).alias("_is_entry")),
            allowMissingColumns=True,
        )
        .dropna(subset=[key, time])
    )
    return (
        with_running_aggregates(
            timeline, [key], [time, "_is_entry", value], _next=next_value(value)
        )
        .filter("NOT _is_entry AND _next IS NOT NULL")
        .select(*left.columns, col("_next").alias(value))
    )
