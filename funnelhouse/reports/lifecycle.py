"""Prospect lifecycle reports: backlog, cohorts, durations, transitions and stalled prospects."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    datediff,
    explode,
    expr,
    inline,
    lit,
    sequence,
    when,
)

from funnelhouse.functions.columns import safe_divide, record
from funnelhouse.functions.times import (
    truncate_to_day,
    truncate_to_month,
    seconds_between,
)
from funnelhouse.models.events import STATUS_BY_FEED
from funnelhouse.models.histories import (
    HAS_PROSPECT_AND_TIME,
    get_stage_times,
    build_status_periods,
)
from funnelhouse.models.staging import Staging
from funnelhouse.operators.percentiles import describe_distribution
from funnelhouse.operators.sequences import previous_value, with_running_aggregates
from funnelhouse.sources.scratch import materialize

# The steps whose duration is measured, as (start feed, end feed) pairs.
STAGE_STEPS = (
    ("created", "booked"),
    ("booked", "assigned"),
    ("assigned", "offer_sent"),
    ("offer_sent", "installed"),
    ("created", "installed"),
    ("created", "closed"),
)


def month_end_backlog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count prospect entries, exits and month-end backlog for each month (UTC) and status."""
    flows = (
        build_status_periods(Staging.over(spark, source_dir).events)
        .selectExpr(
            "prospect_status",
            "stack(2, valid_from, 1, valid_to, 0) AS (time, entering)",
        )
        .filter("time IS NOT NULL")
        .groupBy(truncate_to_month("time").alias("month"), "prospect_status")
        .agg(expr("sum(entering) AS entered"), expr("sum(1 - entering) AS exited"))
    )
    flows = materialize(flows)
    calendar = (
        flows.agg(expr("sequence(min(month), max(month), INTERVAL 1 MONTH) AS months"))
        .select(explode("months").alias("month"))
        .withColumn("prospect_status", explode(lit(list(STATUS_BY_FEED.values()))))
    )
    cumulative_window = Window.partitionBy("prospect_status").orderBy("month")
    backlog = F.sum(col("entered") - col("exited")).over(cumulative_window)
    return (
        calendar.join(flows, ["month", "prospect_status"], "left")
        .fillna(0)
        .select(
            "month", "prospect_status", backlog.alias("prospects"), "entered", "exited"
        )
    )


def cohort_install_curve(
    spark: SparkSession, source_dir: str, weeks: int = 26
) -> DataFrame:
    """Return each monthly cohort's cumulative install rate by week since prospect creation."""
    prospects = Staging.over(spark, source_dir).state(
        "dh_prospect_creation", "dh_installation"
    )
    days_to_install = datediff(
        truncate_to_day("dh_installation"), truncate_to_day("dh_prospect_creation")
    )
    installed_by_week = when(col("delay") < 7 * col("week"), col("count")).otherwise(0)
    return (
        prospects.filter("dh_prospect_creation IS NOT NULL")
        .groupBy(
            truncate_to_month("dh_prospect_creation").alias("cohort"),
            days_to_install.alias("delay"),
        )
        .count()
        .withColumn("week", explode(sequence(lit(1), lit(weeks))))
        .groupBy("cohort", "week")
        .agg(
            F.sum("count").alias("prospects"),
            F.sum(installed_by_week).alias("installed"),
        )
        .withColumn("installed_share", safe_divide("installed", "prospects"))
    )


def stage_durations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the mean, median and p90 hours between stages, by the start stage's month (UTC)."""
    steps = (
        record(
            from_feed=lit(start),
            to_feed=lit(end),
            month=truncate_to_month(start),
            seconds=seconds_between(start, end),
        )
        for start, end in STAGE_STEPS
    )
    stage_times = get_stage_times(Staging.over(spark, source_dir).events)
    durations = stage_times.select(inline(array(*steps))).filter("seconds >= 0")
    keys = ["from_feed", "to_feed", "month"]
    stats = describe_distribution(
        durations, keys, "seconds", {"median": 0.5, "p90": 0.9}
    )
    hour_exprs = (
        f"{measure} / 3600 AS {measure}_hours" for measure in ("mean", "median", "p90")
    )
    return stats.selectExpr(*keys, "count AS prospects", *hour_exprs)


def stage_transitions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the frequency and mean duration of direct feed transitions in prospect histories."""
    events = Staging.over(spark, source_dir).events.filter(HAS_PROSPECT_AND_TIME)
    events_with_previous = with_running_aggregates(
        materialize(
            events.select(
                "id_prospect", "event_datetime", "event_id", "feed"
            ).distinct()
        ),
        ["id_prospect"],
        ["event_datetime", "event_id"],
        from_feed=previous_value("feed"),
        from_time=previous_value("event_datetime"),
    )
    transitions = (
        events_with_previous.filter("from_feed IS NOT NULL")
        .groupBy("from_feed", col("feed").alias("to_feed"))
        .agg(
            count("*").alias("transitions"),
            count_distinct("id_prospect").alias("prospects"),
            F.sum(seconds_between("from_time", "event_datetime")).alias("seconds"),
        )
    )
    total_outgoing = F.sum("transitions").over(Window.partitionBy("from_feed"))
    return transitions.withColumns(
        {
            "share": safe_divide("transitions", total_outgoing),
            "mean_seconds": safe_divide("seconds", "transitions"),
        }
    ).drop("seconds")


def stalled_prospects(
    spark: SparkSession,
    source_dir: str,
    as_of: date = date(2025, 1, 1),
    max_idle_days: int = 30,
) -> DataFrame:
    """Return open prospects whose idle time is unknown or exceeds `max_idle_days`, with owners."""
    output_cols = ("id_prospect", "prospect_status", "assigned_user", "cost_center")
    idle_days = datediff(lit(as_of), truncate_to_day("dh_last_modification"))
    return (
        Staging.over(spark, source_dir)
        .state(*output_cols, "dh_last_modification", "dh_closing", "closing_reason")
        .filter("prospect_status NOT IN ('INSTALLED', 'CLOSED')")
        .filter("dh_closing IS NULL AND closing_reason IS NULL")
        .filter(idle_days.isNull() | (idle_days > max_idle_days))
        .select(*output_cols, "dh_last_modification", idle_days.alias("idle_days"))
    )
