"""Source freshness checks and event arrival lag metrics."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    ceil,
    coalesce,
    count_if,
    explode,
    inline,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    when,
)

from funnelhouse.functions.parsing import parse_load_stamp
from funnelhouse.functions.times import timestamp_ntz_literal, seconds_between
from funnelhouse.operators.merging import union_all
from funnelhouse.operators.projections import with_columns_no_pushdown
from funnelhouse.operators.sketches import aggregate_sketches
from funnelhouse.sources.readers import read_source
from funnelhouse.sources.schemas import CAMPAIGN_LISTS, FEEDS, SOURCE_SCHEMAS

DEFAULT_CHECK_TIME = datetime(2025, 1, 1, 6)

# Tables that hold several separately loaded sources: table -> (discriminator column, source names).
_SOURCE_SUBSETS = {
    "opportunity_events": ("feed", FEEDS),
    "campaign_lists": ("list_name", CAMPAIGN_LISTS),
}

# A KLL sketch of this size has a rank error of about 0.02%.
_LAG_SKETCH_SIZE = 2**14


def source_freshness(
    spark: SparkSession,
    source_dir: str,
    as_of: datetime = DEFAULT_CHECK_TIME,
    warn_after: timedelta = timedelta(hours=24),
) -> DataFrame:
    """Return the age of each source's latest load at `as_of` (UTC).

    The status is 'pass', 'warn' if older than `warn_after`, or 'error' if no load timestamp parses.
    """
    load_time_dfs, source_names = [], []
    for table in SOURCE_SCHEMAS:
        source_expr, subset_names = _SOURCE_SUBSETS.get(table, (f"'{table}'", [table]))
        df = read_source(spark, source_dir, table)
        load_time_dfs.append(df.selectExpr(f"{source_expr} AS source", "proctime"))
        source_names.extend(subset_names)

    loaded_at = parse_load_stamp("proctime")
    load_stats = (
        union_all(load_time_dfs)
        .groupBy("source")
        .agg(
            F.max(loaded_at).alias("max_loaded_at"),
            count_if(loaded_at.isNull()).alias("bad"),
        )
    )
    age = seconds_between("max_loaded_at", timestamp_ntz_literal(as_of)).cast("bigint")
    status = when(age > warn_after.total_seconds(), "warn").when(
        age.isNotNull(), "pass"
    )
    expected_sources = spark.range(1).select(explode(lit(source_names)).alias("source"))
    return expected_sources.join(load_stats, "source", "left").select(
        "source",
        "max_loaded_at",
        age.alias("age_seconds"),
        coalesce("bad", lit(0)).alias("unreadable_rows"),
        status.otherwise("error").alias("status"),
    )


def approx_arrival_lag(
    spark: SparkSession, source_dir: str, percentiles: Sequence[int] = (50, 90, 95, 99)
) -> DataFrame:
    """Estimate percentiles of event-to-load lag in seconds, for sizing a fact's lookback window."""
    # Load timestamps are whole seconds, so rounding up equals truncating the event time to seconds.
    lag = ceil(seconds_between("event_datetime", parse_load_stamp("proctime")))
    quantiles = [percentile / 100 for percentile in percentiles]
    events = read_source(spark, source_dir, "opportunity_events")
    lags = with_columns_no_pushdown(events, lag=lag.cast("bigint")).dropna(subset="lag")
    sketch = kll_sketch_agg_bigint("lag", _LAG_SKETCH_SIZE)
    return (
        aggregate_sketches(
            lags, ["feed"], sketch, lambda s: kll_merge_agg_bigint(s, _LAG_SKETCH_SIZE)
        )
        .withColumnRenamed("count", "events")
        .withColumn(
            "lag_seconds", kll_sketch_get_quantile_bigint("sketch", lit(quantiles))
        )
        .withColumn("percentile", lit(list(percentiles)))
        .select("feed", "events", inline(arrays_zip("percentile", "lag_seconds")))
        .select("feed", "percentile", "events", "lag_seconds")
    )
