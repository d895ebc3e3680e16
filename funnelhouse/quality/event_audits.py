"""Audits for orphan or inconsistent events, and for lookups that would duplicate prospect rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, isnull, lit, when

from funnelhouse.functions.text import normalize_text
from funnelhouse.models.closures import IS_DUE_TO_OPPORTUNITY
from funnelhouse.models.staging import Staging
from funnelhouse.operators.joins import effective_dated_lookup, join_skewed
from funnelhouse.operators.merging import union_all

_IS_CREATION = "feed = 'created' AND id_prospect IS NOT NULL"


def orphan_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return events that match no created prospect or are inconsistent with its creation events."""
    events = Staging.over(spark, source_dir).events
    join_keys = ["id_prospect", "opportunity_number"]
    creations = events.filter(_IS_CREATION)
    prospects = creations.groupBy("id_prospect").agg(
        F.min("event_datetime").alias("first_created"),
        lit(True).alias("known_prospect"),
    )
    known_pairs = creations.select(*join_keys, lit(True).alias("known_pair")).distinct()

    updates = events.filter("feed <> 'created'").select(
        "event_id", "feed", *join_keys, "event_datetime"
    )
    joined = join_skewed(
        join_skewed(updates, prospects, join_keys[:1], "left"),
        known_pairs,
        join_keys,
        "left",
    )
    problem = (
        when(isnull("id_prospect"), "no_id")
        .when(isnull("known_prospect"), "unknown_prospect")
        .when(isnull("known_pair"), "other_opportunity")
        .when(col("event_datetime") < col("first_created"), "before_creation")
    )
    findings = joined.select("event_id", "feed", *join_keys, problem.alias("problem"))
    return findings.filter("problem IS NOT NULL").distinct()


def merge_key_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the prospects for which a lookup matches multiple rows.

    The models resolve these conflicts, but each one indicates a source row worth correcting.
    """
    staging = Staging.over(spark, source_dir)
    prospects = staging.state("id_prospect", "ds_acd", "dh_prospect_creation")

    acd_matches = effective_dated_lookup(
        prospects,
        staging.call_center.acds,
        "acd",
        on=col("ds_acd") == normalize_text("acd.name"),
        at="dh_prospect_creation",
        how="inner",
    )
    listing_counts = (
        staging.call_center.source("prospect_campaigns")
        .groupBy(col("id_prospecto").alias("id_prospect"))
        .count()
    )
    counts_by_cause = {
        "acd_overlap": acd_matches.groupBy("id_prospect").count(),
        "listed_campaign": listing_counts.join(prospects, "id_prospect", "semi"),
        "due_to_opp": _count_overlap_closure_pairs(staging.events),
    }
    return union_all(
        counts.selectExpr("id_prospect", f"'{cause}' AS cause", "count AS matches")
        for cause, counts in counts_by_cause.items()
    ).filter("matches > 1")


def _count_overlap_closure_pairs(events: DataFrame) -> DataFrame:
    """Count (creation, overlap closure) pairs per prospect without a many-to-many join."""
    closure_counts = (
        events.filter(IS_DUE_TO_OPPORTUNITY)
        .groupBy("opportunity_number")
        .agg(count_distinct("event_id").alias("closures"))
    )
    creations = events.filter(_IS_CREATION).select(
        "event_id", "id_prospect", "opportunity_number"
    )
    return (
        join_skewed(creations.distinct(), closure_counts, ["opportunity_number"])
        .groupBy("id_prospect")
        .agg(F.sum("closures").alias("count"))
    )
