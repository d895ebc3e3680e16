"""Audits of effective-dated master data and the impact of its errors on lead matching."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_sub,
    expr,
    isnull,
    lag,
    lead,
    lit,
    when,
)

from funnelhouse.functions.columns import safe_divide
from funnelhouse.functions.times import truncate_to_day, truncate_to_month
from funnelhouse.models.attribution import attribute_leads
from funnelhouse.models.call_center import CallCenter
from funnelhouse.models.masters import union_routing_periods, fill_null_end_dates
from funnelhouse.models.staging import Staging
from funnelhouse.operators.joins import effective_dated_lookup, is_valid_at, lookup
from funnelhouse.operators.merging import diff_by_key, union_all
from funnelhouse.session import run_concurrently

_ROUTED_CALLS = ("inbound_calls", "dialer_contacts")
_EFFECTIVE_DATED = ("acd_master", "origin_master", "campaign_lists")


def find_gaps_and_overlaps(periods: DataFrame) -> DataFrame:
    """Return each master key's maximal date ranges covered by no period or by more than one.

    Coverage changes only on the day a period starts and on the day after it ends, so the cost
    scales with the number of periods rather than the number of days.
    """
    keys = ["kind", "master_key"]
    date_window = Window.partitionBy(*keys).orderBy("dt_start")
    active_count = F.sum("change").over(date_window)
    problem = (
        when(active_count == 0, "gap")
        .when(active_count > 1, "overlap")
        .otherwise("none")
    )
    return (
        periods.filter("dt_start <= dt_end")
        .distinct()
        .selectExpr(
            "kind",
            "if(kind = 'acd', CAST(id_acd AS string), name) AS master_key",
            "stack(2, dt_start, 1, date_add(dt_end, 1), -1) AS (day, change)",
        )
        .groupBy(*keys, col("day").alias("dt_start"))
        .agg(F.sum("change").alias("change"))
        .withColumn("problem", problem)
        .withColumn("problem_before", lag("problem").over(date_window))
        .filter("problem IS DISTINCT FROM problem_before")
        .withColumn("dt_end", date_sub(lead("dt_start").over(date_window), 1))
        .filter("problem <> 'none' AND dt_end IS NOT NULL")
        .select(*keys, "dt_start", "dt_end", "problem")
    )


def master_validity_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return gaps and overlaps in the ACD and origin masters, with counts of affected calls."""
    call_center = CallCenter(spark, source_dir)
    faults = find_gaps_and_overlaps(
        union_routing_periods(call_center.acds, call_center.origins)
    )
    daily_calls = (
        union_all(
            call_center.source(name).selectExpr(
                "CAST(fentradacampana AS date) AS day",
                "stack(2, 'acd', CAST(idnumacd AS string), 'origin', upper(trim(desorigen))) "
                "AS (kind, master_key)",
            )
            for name in _ROUTED_CALLS
        )
        .groupBy("kind", "master_key", "day")
        .count()
    )
    join_condition = expr("kind = fault.kind AND master_key = fault.master_key")
    affected_calls = effective_dated_lookup(
        daily_calls, faults, "fault", join_condition, "day", "inner"
    )
    return (
        union_all(
            [
                affected_calls.select("fault.*", "count"),
                faults.withColumn("count", lit(0)),
            ]
        )
        .groupBy(*faults.columns)
        .agg(F.sum("count").alias("calls"))
        .withColumnsRenamed({"dt_start": "first_day", "dt_end": "last_day"})
    )


def lead_lookup_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count calls by lead source, month and ACD lookup outcome (unique match or failure reason)."""
    call_center = CallCenter(spark, source_dir)
    daily_calls = (
        call_center.contacts(*_ROUTED_CALLS)
        .groupBy(
            "source_table",
            "id_num_acd",
            truncate_to_day("dh_campaign_entry").alias("day"),
        )
        .count()
    )
    outcome = (
        when(expr("coalesce(id_num_acd, 0) = 0"), "no_code")
        .when(col("periods") == 0, "unknown_code")
        .when(isnull("day"), "no_time")
        .when(col("valid_periods") == 0, "not_valid")
        .when(col("valid_periods") == 1, "matched")
        .otherwise("ambiguous")
    )
    source_month_window = Window.partitionBy("source_table", "month")
    return (
        lookup(daily_calls, call_center.acds, "acd", expr("id_num_acd = acd.id_acd"))
        .groupBy(*daily_calls.columns)
        .agg(
            count("acd.id_acd").alias("periods"),
            count_if(is_valid_at("acd", "day")).alias("valid_periods"),
        )
        .groupBy(
            "source_table",
            truncate_to_month("day").alias("month"),
            outcome.alias("outcome"),
        )
        .agg(F.sum("count").alias("calls"))
        .withColumn(
            "share", safe_divide("calls", F.sum("calls").over(source_month_window))
        )
    )


def master_fix_restatement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the attributions that would change if null end dates were treated as open-ended."""
    staging = Staging.over(spark, source_dir)
    overrides = {
        name: fill_null_end_dates(staging.call_center.source(name))
        for name in _EFFECTIVE_DATED
    }
    fixed_call_center = CallCenter(spark, source_dir, overrides)
    (state, baseline), fixed_candidates = run_concurrently(
        spark, staging.state_and_attribution, lambda: fixed_call_center.contending_leads
    )
    restated = attribute_leads(state, fixed_call_center.acds, fixed_candidates)

    compare_cols = ("source_cdm", "channel_cdm", "criteria")
    old, new = (df.select("id_prospect", *compare_cols) for df in (baseline, restated))
    return diff_by_key(old, new, "id_prospect").selectExpr(
        "id_prospect",
        "CASE WHEN old IS NULL THEN 'gained' WHEN new IS NULL THEN 'lost' ELSE 'changed' END "
        "AS change_type",
        *(
            f"{side}.{name} AS {side}_{name}"
            for name in compare_cols
            for side in ("old", "new")
        ),
    )
