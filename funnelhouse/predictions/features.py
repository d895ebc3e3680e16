"""Features available when a prospect is created or a person is first contacted."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, expr

from funnelhouse.functions.text import normalize_text
from funnelhouse.models.call_center import CallCenter
from funnelhouse.models.events import EVENT_ORDER
from funnelhouse.models.leads import DEFER_TO_ORIGIN
from funnelhouse.models.staging import Staging
from funnelhouse.operators.joins import effective_dated_lookup
from funnelhouse.operators.ranking import first_per_key

_ROUTING_EXPRS = {
    "acd_channel": "acd.channel_cdm",
    "origin_channel": "origin.channel_cdm",
    "routed_channel": (
        f"if(acd.channel <> '{DEFER_TO_ORIGIN}', acd.channel_cdm, origin.channel_cdm)"
    ),
    "campaign_type": "coalesce(acd.ds_campaign_type, origin.ds_campaign_type)",
}
ROUTING_FEATURES = tuple(_ROUTING_EXPRS)

_PREMISES_EXPRS = {
    "selling_channel": "ownership_channel",
    "premises": "segment_subtype",
    "existing_alarm": "current_alarm_system",
    "province": "left(trim(zip_code), 2)",
}
PREMISES_FEATURES = tuple(_PREMISES_EXPRS)

_FIRST_CONTACT_EXPRS = {
    "creating_campaign": "scampanacreacionprospecto",
    "handling_campaign": "campania",
    "hour_of_day": "hour(first_contact)",
    "day_of_week": "dayofweek(first_contact)",
}
FIRST_CONTACT_FEATURES = (*_FIRST_CONTACT_EXPRS, *_ROUTING_EXPRS)


def _to_categorical_exprs(feature_exprs: dict[str, str]) -> list[str]:
    """Cast each feature to a trimmed, uppercase string; missing values form their own category."""
    return [
        f"coalesce(upper(trim(string({sql}))), '') AS {name}"
        for name, sql in feature_exprs.items()
    ]


def _join_routing_masters(
    df: DataFrame, call_center: CallCenter, acd_match: Column, origin: str, at: str
) -> DataFrame:
    df = effective_dated_lookup(df, call_center.acds, "acd", acd_match, at)
    origin_match = normalize_text(origin) == col("origin.name")
    return effective_dated_lookup(df, call_center.origins, "origin", origin_match, at)


def build_creation_features(staging: Staging) -> DataFrame:
    """Return the premises and routing features from each prospect's latest `created` event."""
    feature_exprs = _PREMISES_EXPRS | _ROUTING_EXPRS
    features_df = _join_routing_masters(
        staging.events.filter("feed = 'created' AND id_prospect IS NOT NULL"),
        staging.call_center,
        acd_match=normalize_text("ds_acd") == normalize_text("acd.name"),
        origin="ds_origin",
        at="dh_prospect_creation",
    ).selectExpr("id_prospect", *EVENT_ORDER, *_to_categorical_exprs(feature_exprs))
    # Overlapping master validity periods duplicate an event, so use the features as tie-breakers.
    latest_df = first_per_key(
        features_df, ["id_prospect"], [*map(desc, EVENT_ORDER), *feature_exprs]
    )
    return latest_df.drop(*EVENT_ORDER)


def build_first_contact_features(call_center: CallCenter) -> DataFrame:
    """Return the timestamp and features of the first dialer contact for each contact code."""
    contacts = (
        call_center.source("dialer_contacts")
        .selectExpr(
            "*", "perfildirectorio AS id_easy_code", "fentradacampana AS first_contact"
        )
        .filter("id_easy_code <> 0 AND first_contact IS NOT NULL")
    )
    features_df = _join_routing_masters(
        contacts,
        call_center,
        expr("idnumacd = acd.id_acd"),
        "desorigen",
        "first_contact",
    ).selectExpr(
        "id_easy_code",
        "first_contact",
        *_to_categorical_exprs(_FIRST_CONTACT_EXPRS | _ROUTING_EXPRS),
    )
    return first_per_key(
        features_df, ["id_easy_code"], ["first_contact", *FIRST_CONTACT_FEATURES]
    )
