"""Leads: contacts enriched with ACD or origin marketing attributes as of the contact date."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from funnelhouse.functions.text import contains_none, is_null_or_not_in, not_blank
from funnelhouse.functions.times import truncate_to_day
from funnelhouse.models.contacts import HAS_CONTACT_CODE
from funnelhouse.models.masters import VALIDITY_EXPRS
from funnelhouse.operators.joins import effective_dated_lookup, is_valid_at, lookup
from funnelhouse.operators.projections import with_columns_no_pushdown

LEAD_COLUMNS = """
    id_prospect source_table id_num_acd id_easy_code campaign_name dh_campaign_entry ds_origin
    source_esp source_cdm source_subcategory channel_cdm company_name ds_business_model
    ds_campaign_type
""".split()

# Sentinel ACD value meaning that the attribute comes from the lead's origin.
DEFER_TO_ORIGIN = "SEGUN ORIGEN"

# Maps each marketing attribute to the flag that defers it to the origin. The channel has its own
# flag, and all source-related attributes share another.
ATTRIBUTE_DEFER_FLAGS = {
    "source_esp": "defers_source",
    "source_cdm": "defers_source",
    "source_subcategory": "defers_source",
    "channel_cdm": "defers_channel",
    "company_name": "defers_source",
    "ds_campaign_type": "defers_source",
}

# Master columns joined to leads. Attributes are upper-cased before the join to avoid per-lead work.
_MASTER_LOOKUP_EXPRS = (
    "dt_start",
    "dt_end",
    *(f"upper({name}) AS {name}" for name in ATTRIBUTE_DEFER_FLAGS),
)

# Dialer campaigns qualify if they belong to this business line and aren't the assignment queue.
DIALER_BUSINESS_LINE = "Contact Center"
ASSIGNMENT_CAMPAIGN = "SP_AsignMkt"
IS_MARKETING_CAMPAIGN = (
    "list_name = 'calls' AND in_scope = 1 OR list_name = 'dialer' "
    f"AND linea_de_negocio = '{DIALER_BUSINESS_LINE}' AND campana <> '{ASSIGNMENT_CAMPAIGN}'"
)

# 'X' marks an ACD without a service number. ACDs whose code starts with 6 never override.
IS_OVERRIDING_LINE = "phone_number <> 'X' AND NOT startswith(acd_code, '6')"

# Ids of ACDs whose leads are excluded from attribution.
EXCLUDED_ACD_IDS = (26, 117, 504, 532, 600)

# Channels containing this substring are call-backs, not marketing.
CALLBACK_CHANNEL = "RELL"

HAS_ORIGIN = "coalesce(ds_origin, '') NOT IN ('', ' ')"


def enrich_contacts(
    contacts: DataFrame, acds: DataFrame, origins: DataFrame, campaign_lists: DataFrame
) -> DataFrame:
    """Filter batch or streaming contacts to marketing campaigns and add their attributes.

    All layouts use the same lookups, none of which shuffles the contacts. A contact fans out to
    one row per combination of matching campaign list and master rows.
    """
    with_day = contacts.withColumn("day", truncate_to_day("dh_campaign_entry"))
    leads = _with_routing_attributes(
        _filter_marketing_campaigns(with_day, campaign_lists), acds, origins
    )
    if "dialled_number" in contacts.columns:
        leads = _apply_dialled_line_overrides(leads, acds)
    return with_columns_no_pushdown(
        leads.drop("day"), **{name: col(name) for name in ATTRIBUTE_DEFER_FLAGS}
    )


def _filter_marketing_campaigns(
    contacts: DataFrame, campaign_lists: DataFrame
) -> DataFrame:
    marketing_campaigns = campaign_lists.filter(IS_MARKETING_CAMPAIGN).selectExpr(
        "list_name", "campana", *VALIDITY_EXPRS
    )
    matches_campaign = expr(
        "list_name = listing.list_name AND list_key = listing.campana"
    )
    # Only the dialer's list is effective-dated.
    is_effective = expr("list_name = 'calls'") | is_valid_at("listing", "day")
    return (
        lookup(
            contacts, marketing_campaigns, "listing", matches_campaign & is_effective
        )
        .filter("list_name IS NULL OR listing IS NOT NULL")
        .drop("listing")
    )


def _with_routing_attributes(
    contacts: DataFrame, acds: DataFrame, origins: DataFrame
) -> DataFrame:
    """Add each attribute from the contact's ACD, or from its origin if the ACD defers to it."""
    acds_by_id_or_name = acds.selectExpr(
        "explode(array('id ' || id_acd, 'name ' || name)) AS known_as",
        "id_acd",
        f"source_esp = '{DEFER_TO_ORIGIN}' AS defers_source",
        f"channel = '{DEFER_TO_ORIGIN}' AS defers_channel",
        *_MASTER_LOOKUP_EXPRS,
    )
    matches_acd = expr(
        "acd.known_as = coalesce('id ' || id_num_acd, 'name ' || acd_name)"
    )
    joined = effective_dated_lookup(
        contacts, acds_by_id_or_name, "acd", matches_acd, "day"
    )
    origins = origins.selectExpr("name", *_MASTER_LOOKUP_EXPRS)
    matches_origin = expr("origin.name = origin_key")
    joined = effective_dated_lookup(joined, origins, "origin", matches_origin, "day")

    # An inbound call uses its own ACD id even if no validity period matches, leaving its
    # attributes null. The other layouts fall back to their origin.
    is_unrouted = "coalesce(if(source_table = 'I', id_num_acd, acd.id_acd), 0) = 0"
    attribute_exprs = {
        name: expr(f"if({is_unrouted} OR acd.{defer_flag}, origin.{name}, acd.{name})")
        for name, defer_flag in ATTRIBUTE_DEFER_FLAGS.items()
    }
    attribute_exprs["id_num_acd"] = expr("coalesce(id_num_acd, acd.id_acd)")
    # No master table provides a business model yet.
    attribute_exprs["ds_business_model"] = expr("CAST(NULL AS string)")
    return joined.withColumns(attribute_exprs).drop("acd", "origin")


def _apply_dialled_line_overrides(leads: DataFrame, acds: DataFrame) -> DataFrame:
    """Override attributes with non-null values from the ACD whose service number was dialled."""
    lines = acds.filter(IS_OVERRIDING_LINE).selectExpr(
        "phone_number", *_MASTER_LOOKUP_EXPRS
    )
    return (
        effective_dated_lookup(
            leads, lines, "line", expr("line.phone_number = dialled_number"), "day"
        )
        .withColumns(
            {
                name: expr(f"coalesce(line.{name}, {name})")
                for name in ATTRIBUTE_DEFER_FLAGS
            }
        )
        .drop("line")
    )


def filter_marketing_leads(leads: DataFrame) -> DataFrame:
    """Keep leads with an ACD or origin, a source and a marketing channel; drop excluded ACDs."""
    return leads.filter(f"id_num_acd IS NOT NULL OR {HAS_ORIGIN}").filter(
        is_null_or_not_in("id_num_acd", EXCLUDED_ACD_IDS)
        & not_blank("source_cdm")
        & not_blank("channel_cdm")
        & contains_none("channel_cdm", [CALLBACK_CHANNEL])
    )


def attributable_leads(leads: DataFrame) -> DataFrame:
    """Return marketing leads with a contact code, for use in attribution. Duplicates are kept."""
    return (
        filter_marketing_leads(leads).filter(HAS_CONTACT_CODE).selectExpr(*LEAD_COLUMNS)
    )
