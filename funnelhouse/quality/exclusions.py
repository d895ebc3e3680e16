"""Reasons a prospect has no snapshot row or attributed lead, where fact tables only show a null."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    explode,
    isnull,
    nullifzero,
    when,
)

from funnelhouse.functions.parsing import parse_id
from funnelhouse.models import attribution, snapshots
from funnelhouse.models.staging import Staging
from funnelhouse.operators.joins import join_skewed
from funnelhouse.sources.scratch import materialize


def snapshot_exclusions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return one row per prospect and snapshot rule that excludes it from visit reporting."""
    staging = Staging.over(spark, source_dir)
    prospects = materialize(staging.state(*snapshots.PROSPECT_COLUMNS))
    output_cols = ("id_prospect", "prospect_status", "cost_center")

    rules = snapshots.build_eligibility_rules()
    failed_rules = array(
        *(when(~passes.eqNullSafe(True), rule) for rule, passes in rules.items())
    )
    rule_exclusions = prospects.select(
        *output_cols, explode(array_compact(failed_rules)).alias("rule")
    )
    routing_exclusions = snapshots.filter_by_reported_acd(
        prospects, staging.call_center.acds, "anti"
    )
    return rule_exclusions.union(
        routing_exclusions.selectExpr(*output_cols, "'routing' AS rule")
    )


def attribution_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each prospect without an attributed lead, with the first reason that applies.

    - `no_marketing_acd`: it wasn't created under a valid marketing ACD in 2017 or later.
    - `no_contact_code`: its contact code is missing, unparseable or 0.
    - `acd_not_matched`: its ACD is excluded from matching by contact code.
    - `no_usable_lead`: its code has no lead with a timestamp and all attributes.
    - `leads_too_old`: all usable leads predate it by more than 100 days.
    """
    staging = Staging.over(spark, source_dir)
    acds = staging.call_center.acds
    state, attributed = staging.state_and_attribution()
    eligible = attribution.filter_eligible_for_prospect_match(state, acds)
    eligible_by_code = attribution.filter_eligible_for_code_match(state, acds)
    codes_with_leads = (
        staging.call_center.contending_leads.filter("criterion = 1")
        .selectExpr("match_key AS code", "true AS has_leads")
        .distinct()
    )
    unattributed = (
        state.join(attributed, "id_prospect", "anti")
        .join(
            eligible.selectExpr("id_prospect", "true AS is_open"), "id_prospect", "left"
        )
        .join(
            eligible_by_code.selectExpr("id_prospect", "true AS by_code"),
            "id_prospect",
            "left",
        )
        .withColumn("code", nullifzero(parse_id("id_easy_code")))
    )
    reason = (
        when(isnull("is_open"), "no_marketing_acd")
        .when(isnull("code"), "no_contact_code")
        .when(isnull("by_code"), "acd_not_matched")
        .when(isnull("has_leads"), "no_usable_lead")
        .otherwise("leads_too_old")
    )
    return join_skewed(unattributed, codes_with_leads, ["code"], "left").select(
        *attribution.PROSPECT_SIDE_COLUMNS, "ds_acd", reason.alias("reason")
    )
