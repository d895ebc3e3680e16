"""Change data capture for the prospect state since an earlier load."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_if,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    make_dt_interval,
    when,
)

from funnelhouse.functions.columns import safe_divide
from funnelhouse.functions.parsing import is_loaded_before
from funnelhouse.functions.times import timestamp_ntz_literal
from funnelhouse.models.staging import Staging
from funnelhouse.models.state import CURRENT_STATE_COLUMNS
from funnelhouse.operators.merging import diff_by_key
from funnelhouse.plans.facts import CHANGE_TIME_COLUMN, FACT_KEY, compute_watermark
from funnelhouse.plans.replays import OCTOBER_RUN
from funnelhouse.session import run_concurrently


def _get_state_changes(staging: Staging, cutoff: datetime) -> DataFrame:
    """Return the `old` and `new` state of each prospect changed by events loaded since `cutoff`."""
    loaded_since_cutoff = isnull("proctime") | ~is_loaded_before("proctime", cutoff)
    affected_staging = staging.affected_by(staging.events.filter(loaded_since_cutoff))
    return diff_by_key(
        affected_staging.as_loaded_before(cutoff).state(*CURRENT_STATE_COLUMNS),
        affected_staging.state(*CURRENT_STATE_COLUMNS),
        FACT_KEY,
    )


def _get_changes_with_watermark(staging: Staging, cutoff: datetime) -> DataFrame:
    """Return `_get_state_changes` with the `watermark` set by the load at `cutoff`."""
    changes, watermark = run_concurrently(
        staging.spark,
        lambda: _get_state_changes(staging, cutoff),
        lambda: compute_watermark(
            staging.as_loaded_before(cutoff).state(CHANGE_TIME_COLUMN)
        ),
    )
    return changes.withColumn("watermark", timestamp_ntz_literal(watermark))


def fact_change_feed(
    spark: SparkSession, source_dir: str, cutoff: datetime = OCTOBER_RUN
) -> DataFrame:
    """Return prospects inserted or updated since a load at `cutoff`, with the changed columns."""
    changed_column_exprs = (
        expr(
            f"CASE WHEN old.{column} IS DISTINCT FROM new.{column} THEN '{column}' END"
        )
        for column in sorted(CURRENT_STATE_COLUMNS)
    )
    return (
        _get_state_changes(Staging.over(spark, source_dir), cutoff)
        .withColumn(
            "changed_columns",
            when(isnotnull("old"), concat_ws(",", *changed_column_exprs)),
        )
        .selectExpr(
            "id_prospect",
            "if(old IS NULL, 'insert', 'update') AS change_type",
            "changed_columns",
            "old.prospect_status AS old_status",
            "new.prospect_status AS new_status",
            "old.cost_center AS old_cost_center",
            "new.cost_center AS new_cost_center",
        )
    )


def watermark_missed_changes(
    spark: SparkSession, source_dir: str, cutoff: datetime = OCTOBER_RUN
) -> DataFrame:
    """Return the changes since a load at `cutoff` that the next load's watermark filter misses."""
    return (
        _get_changes_with_watermark(Staging.over(spark, source_dir), cutoff)
        .filter("(new.dh_last_modification > watermark) IS NOT TRUE")
        .selectExpr(
            "id_prospect",
            "if(old IS NULL, 'missing', 'stale') AS problem",
            "watermark",
            "old.prospect_status AS stored_status",
            "new.prospect_status AS true_status",
            "old.dh_last_modification AS stored_modification",
            "new.dh_last_modification AS true_modification",
        )
    )


def lookback_coverage(
    spark: SparkSession,
    source_dir: str,
    cutoff: datetime = OCTOBER_RUN,
    lookbacks: Sequence[int] = (0, 1, 7, 30, 90, 365),
) -> DataFrame:
    """For each lookback in days, count the changes since `cutoff` that the next load captures."""
    lookback_days = col("lookback_days")
    is_captured = col(f"new.{CHANGE_TIME_COLUMN}") > col(
        "watermark"
    ) - make_dt_interval(lookback_days)
    changes = _get_changes_with_watermark(Staging.over(spark, source_dir), cutoff)
    # Add a placeholder row so every lookback appears in the output, even if nothing changed.
    return (
        changes.unionByName(spark.range(1), allowMissingColumns=True)
        .withColumn("lookback_days", explode(lit(list(lookbacks))))
        .groupBy("lookback_days")
        .agg(count("new").alias("changes"), count_if(is_captured).alias("caught"))
        .withColumn("caught_share", safe_divide("caught", "changes"))
    )
