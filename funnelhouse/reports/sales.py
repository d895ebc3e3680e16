"""Visits and installations by cost centre, booking agent and management hierarchy."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    expr,
    get,
    grouping_id,
    isnotnull,
    lit,
    nullif,
)

from funnelhouse.functions.columns import safe_divide
from funnelhouse.functions.text import normalize_text, not_blank
from funnelhouse.functions.times import nullify_placeholder_time, truncate_to_month
from funnelhouse.models.staging import Staging
from funnelhouse.operators.graphs import find_ancestors
from funnelhouse.operators.merging import union_all
from funnelhouse.operators.ranking import top_n_per_key
from funnelhouse.reports.measures import outcome_counts

# Aggregation level labels for the visit totals, indexed by grouping id.
_TOTAL_LEVELS = ["month_center", "month", "center", "total"]


def snapshot_visit_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count reportable visits, installations and people by month and cost centre, with subtotals."""
    totals = (
        Staging.over(spark, source_dir)
        .snapshot()
        .withColumn("month", truncate_to_month("dh_foto"))
        .withColumn("is_installed", col("prospect_status") == "INSTALLED")
        .cube("month", "cost_center")
        .agg(
            get(lit(_TOTAL_LEVELS), grouping_id().cast("int")).alias("level"),
            *outcome_counts("visits"),
            count_distinct("id_unique_intender").alias("persons"),
        )
    )
    # A cube over empty input has no grand total row, so add one filled with zeros.
    measures = ("visits", "installed", "persons")
    zero_total = spark.range(1).selectExpr(
        "'total' AS level", *(f"0L AS {name}" for name in measures)
    )
    return (
        union_all([totals, zero_total])
        .groupBy("level", "month", "cost_center")
        .agg(*(F.sum(name).alias(name) for name in measures))
    )


def booker_leaderboard(
    spark: SparkSession, source_dir: str, places: int = 10
) -> DataFrame:
    """Return the top booking agents per month, ranked by most installations, then fewest visits."""
    booker_counts = (
        Staging.over(spark, source_dir)
        .state("booker_user", "dh_visit_appointment", "is_installed")
        .withColumn(
            "month", truncate_to_month(nullify_placeholder_time("dh_visit_appointment"))
        )
        .filter(not_blank("booker_user") & isnotnull("month"))
        .groupBy("month", normalize_text("booker_user").alias("booker"))
        .agg(*outcome_counts("visits"))
    )
    return (
        top_n_per_key(
            booker_counts, ["month"], [desc("installed"), "visits", "booker"], places
        )
        .select("month", "place", "booker", "visits", "installed")
        .withColumn("install_rate", safe_divide("installed", "visits"))
    )


def staff_install_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Roll up prospects and installations for each user and their direct and indirect reports.

    Each member is counted once per team, even with multiple managers or cycles in the hierarchy.
    """
    staging = Staging.over(spark, source_dir)
    edges = staging.call_center.source("staff_users").select(
        nullif(normalize_text("matricula"), lit("")).alias("node"),
        nullif(normalize_text("usr_matricula_responsable"), lit("")).alias("parent"),
    )
    users = edges.selectExpr("explode(array(node, parent)) AS node").dropna().distinct()
    members = find_ancestors(edges).unionByName(
        users.selectExpr("*", "node AS ancestor", "0 AS steps")
    )
    user_counts = (
        staging.state("assigned_user", "is_installed")
        .groupBy(normalize_text("assigned_user").alias("node"))
        .agg(*outcome_counts())
    )
    return (
        members.join(user_counts, "node", "left")
        .fillna(0)
        .groupBy(col("ancestor").alias("user_code"))
        .agg(
            count("*").alias("team_size"),
            F.max("steps").alias("levels"),
            expr("sum(if(steps = 0, prospects, 0)) AS own_prospects"),
            F.sum("prospects").alias("team_prospects"),
            F.sum("installed").alias("team_installed"),
        )
    )
