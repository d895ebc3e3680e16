"""Multi-touch attribution of installations to the leads that preceded them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from funnelhouse.models import attribution
from funnelhouse.models.staging import Staging
from funnelhouse.operators.joins import join_skewed
from funnelhouse.operators.merging import union_all
from funnelhouse.operators.spans import sum_covering_spans, summarize_points
from funnelhouse.session import run_concurrently
from funnelhouse.sources.scratch import materialize


def multi_touch_attribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute first-touch, last-touch and linear attribution of installations per channel.

    A prospect's touches are the distinct (time, channel) pairs of the leads matched by either
    attribution criterion, up to its creation. Touches matched by contact code fall within a time
    span of that code's history, so a sweep line counts and credits them without a range join.
    """
    staging = Staging.over(spark, source_dir)
    acds = staging.call_center.acds
    installed_prospects, touches = run_concurrently(
        spark,
        lambda: materialize(
            staging.state(*attribution.PROSPECT_COLUMNS, "is_installed").filter(
                "is_installed"
            )
        ),
        lambda: materialize(_get_dated_touches(staging.call_center.attributable_leads)),
    )
    code_touches = touches.filter("criterion = 1").selectExpr(
        "match_key AS id_easy_code", "touch.dh_campaign_entry AS time", "touch"
    )
    spans = attribution.filter_eligible_for_code_match(
        installed_prospects, acds
    ).select(
        "id_prospect",
        "id_easy_code",
        attribution.earliest_lead_time().alias("start"),
        col("dh_prospect_creation").alias("end"),
    )
    prospect_touches = join_skewed(
        touches.filter("criterion = 2").selectExpr("match_key AS id_prospect", "touch"),
        attribution.filter_eligible_for_prospect_match(installed_prospects, acds).drop(
            "id_easy_code"
        ),
        ["id_prospect"],
    ).filter("touch.dh_campaign_entry <= dh_prospect_creation")
    prospect_only_touches = _exclude_code_matched_touches(
        prospect_touches, spans, code_touches
    )

    journeys = materialize(
        _summarize_journeys(spans, code_touches, prospect_only_touches)
    )
    credit_cols = ["touches", "linear_credit"]
    weighted_spans = spans.join(journeys, "id_prospect")
    contributions = [
        sum_covering_spans(weighted_spans, code_touches, "id_easy_code", credit_cols),
        join_skewed(prospect_only_touches, journeys, ["id_prospect"]).select(
            "touch", *credit_cols
        ),
        journeys.selectExpr("stack(2, 'first', first, 'last', last) AS (role, touch)"),
    ]
    return (
        union_all(contributions)
        .groupBy("touch.channel_cdm")
        .agg(
            F.sum("touches").alias("touches"),
            expr("count_if(role = 'first') AS first_touch"),
            expr("count_if(role = 'last') AS last_touch"),
            F.sum("linear_credit").cast("double").alias("linear_credit"),
        )
        .filter("touches > 0")
    )


def _get_dated_touches(leads: DataFrame) -> DataFrame:
    """Return distinct touches per contact code (criterion 1) and prospect id (criterion 2)."""
    return (
        attribution.build_keyed_candidates(
            leads.filter("dh_campaign_entry IS NOT NULL")
        )
        .selectExpr(
            "criterion", "match_key", "struct(dh_campaign_entry, channel_cdm) AS touch"
        )
        .distinct()
    )


def _exclude_code_matched_touches(
    prospect_touches: DataFrame, spans: DataFrame, code_touches: DataFrame
) -> DataFrame:
    """Return the touches matched to a prospect by its id but not by its contact code."""
    keyed_touches = join_skewed(
        prospect_touches, spans, ["id_prospect"], "left"
    ).selectExpr(
        "id_prospect",
        "touch",
        "if(touch.dh_campaign_entry >= start, id_easy_code, NULL) AS id_easy_code",
    )
    unmatched_touches = join_skewed(
        keyed_touches, code_touches, ["id_easy_code", "touch"], "anti"
    )
    return unmatched_touches.select("id_prospect", "touch")


def _summarize_journeys(
    spans: DataFrame, code_touches: DataFrame, prospect_only_touches: DataFrame
) -> DataFrame:
    """Return the first touch, last touch and credit per touch for each prospect with touches."""
    partial_summaries = [
        summarize_points(spans, code_touches, "id_easy_code", "touch"),
        prospect_only_touches.selectExpr(
            "id_prospect", "1 AS points", "touch AS first", "touch AS last"
        ),
    ]
    return (
        union_all(partial_summaries)
        .filter("points > 0")
        .groupBy("id_prospect")
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            lit(1).alias("touches"),
            (1 / F.sum("points")).cast("decimal(20,19)").alias("linear_credit"),
        )
    )
