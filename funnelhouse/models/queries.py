"""Query entry points that build each staging model from a directory of raw sources."""

from pyspark.sql import DataFrame, SparkSession

from funnelhouse.models import attribution, campaigns, cost_centers, masters, snapshots
from funnelhouse.models.call_center import CallCenter
from funnelhouse.models.closures import get_last_closure_times
from funnelhouse.models.contacts import CONTACT_COLUMNS
from funnelhouse.models.events import get_latest_events
from funnelhouse.models.leads import LEAD_COLUMNS
from funnelhouse.models.staging import Staging
from funnelhouse.models.state import (
    COST_CENTER_COLUMNS,
    CURRENT_STATE_COLUMNS,
    LIFECYCLE_COLUMNS,
)


def latest_stage_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the latest event per prospect and feed, or per opportunity for closures."""
    return get_latest_events(Staging.over(spark, source_dir).events).select(
        "event_id",
        "feed",
        "id_prospect",
        "opportunity_number",
        "event_datetime",
        "status_name",
        "owner_user",
        "cost_center",
    )


def lifecycle_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each prospect's highest stage, closure, and creation and last modification times."""
    return Staging.over(spark, source_dir).state(*LIFECYCLE_COLUMNS)


def prospect_current_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate the seven lifecycle feeds into one row per prospect."""
    return Staging.over(spark, source_dir).state(*CURRENT_STATE_COLUMNS)


def prospect_cost_center(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each prospect's cost centre and the columns used to derive it."""
    return Staging.over(spark, source_dir).state(*COST_CENTER_COLUMNS)


def prior_valid_cost_center(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the prospect's last valid cost centre before each update event."""
    updates = cost_centers.select_ownership_updates(
        Staging.over(spark, source_dir).events
    )
    return cost_centers.with_prior_cost_center(updates).selectExpr(
        "event_id",
        "id_prospect",
        "event_datetime",
        "cost_center AS raw_cost_center",
        "prev_cost_center",
    )


def closed_events_backfill(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each prospect's last closure time, including closures linked only by opportunity."""
    return get_last_closure_times(Staging.over(spark, source_dir).events)


def routing_masters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the validity periods of ACDs and origins in a common schema."""
    call_center = CallCenter(spark, source_dir)
    return masters.union_routing_periods(call_center.acds, call_center.origins)


def contacts_unified(spark: SparkSession, source_dir: str) -> DataFrame:
    """Union the four lead sources into a common schema with phones and a contact time."""
    return CallCenter(spark, source_dir).contacts().select(*CONTACT_COLUMNS)


def _get_leads_for_layout(
    spark: SparkSession, source_dir: str, layout: str
) -> DataFrame:
    call_center = CallCenter(spark, source_dir)
    return call_center.enrich(call_center.contacts(layout)).select(*LEAD_COLUMNS)


def inbound_leads(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return inbound marketing calls enriched with ACD or origin attributes."""
    return _get_leads_for_layout(spark, source_dir, "inbound_calls")


def outbound_leads(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return outbound marketing calls, with the ACD looked up by name."""
    return _get_leads_for_layout(spark, source_dir, "outbound_calls")


def dialer_leads(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return dialer leads; abandoned calls get their attributes from the dialled number."""
    return _get_leads_for_layout(spark, source_dir, "dialer_contacts")


def form_leads(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return web forms enriched with origin attributes."""
    return _get_leads_for_layout(spark, source_dir, "web_forms")


def eligible_leads(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the distinct leads from all four sources that are eligible for attribution."""
    return CallCenter(spark, source_dir).eligible_leads


def _get_prospect_acds(staging: Staging) -> DataFrame:
    prospects = staging.state(*attribution.PROSPECT_COLUMNS)
    return attribution.get_opportunity_acds(prospects, staging.call_center.acds)


def opportunity_acds(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the prospects eligible for attribution, with the ACD they were created under."""
    return _get_prospect_acds(Staging.over(spark, source_dir))


def lead_match_by_code(spark: SparkSession, source_dir: str) -> DataFrame:
    """Match prospects to leads on contact code, with a 100-day lookback window."""
    staging = Staging.over(spark, source_dir)
    return attribution.match_by_code(
        _get_prospect_acds(staging), staging.call_center.eligible_leads
    )


def lead_match_by_prospect(spark: SparkSession, source_dir: str) -> DataFrame:
    """Match prospects to leads on prospect id."""
    staging = Staging.over(spark, source_dir)
    leads = staging.call_center.eligible_leads
    return attribution.match_by_prospect(_get_prospect_acds(staging), leads)


def lead_attribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the source and channel of each prospect's first qualifying lead."""
    _, attributed = Staging.over(spark, source_dir).state_and_attribution()
    return attributed


def campaign_criteria(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each prospect's related, first, original and latest commercial campaign."""
    profiles = CallCenter(spark, source_dir).source("contact_profiles")
    return campaigns.unpivot_criteria(campaigns.get_profile_campaigns(profiles))


def agent_default_campaign(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each booked prospect with the default campaign of the agent who last booked it."""
    staging = Staging.over(spark, source_dir)
    bookings = get_latest_events(staging.events.filter("feed = 'booked'"))
    with_campaign = staging.call_center.with_agent_campaign(bookings)
    return with_campaign.select("id_prospect", "id_user", "desk", "campaign")


def campaign_creation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the campaign that created each prospect, using the first of six criteria to match."""
    prospects = Staging.over(spark, source_dir).with_creating_campaign(
        "opportunity_number"
    )
    return prospects.select(*campaigns.CREATION_COLUMNS)


def snapshot_eligibility(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the prospects eligible for visit reporting."""
    snapshot = Staging.over(spark, source_dir).snapshot()
    return snapshot.select(
        "id_prospect", "opportunity_number", "prospect_status", "cost_center"
    )


def snapshot_criteria(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the prospects eligible for visit reporting, with their flags and reporting dates."""
    return Staging.over(spark, source_dir).snapshot()


def snapshot_ranked_flags(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the snapshot flags, counting a person's repeat prospects only when installed."""
    return snapshots.rank_repeat_visits(
        Staging.over(spark, source_dir).snapshot()
    ).select(
        "id_prospect",
        "id_unique_intender",
        "prospect_status",
        "num_row_id",
        "is_foto",
        "dh_foto",
        "is_foto_online",
        "dh_foto_online",
    )


def prospect_consolidated(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return one row per prospect with its state, cost centre, lead, campaign and snapshot.

    Also registers the result as the temp view `prospect_consolidated`, for SQL and DESCRIBE.
    """
    consolidated = Staging.over(spark, source_dir).record()
    consolidated.createOrReplaceTempView("prospect_consolidated")
    return consolidated
