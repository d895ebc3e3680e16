"""Parse raw lifecycle events into typed id, JSON and timestamp columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, isnotnull, when

from funnelhouse.functions.parsing import (
    parse_json_sql,
    extract_flat_json_text_sql,
    parse_id_sql,
    is_flat_object_sql,
    is_malformed_sql,
    extract_json_text_sql,
    parse_load_stamp,
)
from funnelhouse.functions.times import local_time_sql
from funnelhouse.operators.ranking import latest_per_key

# Event sort key: event time with nulls last, then delivery id as the tie-breaker.
EVENT_ORDER = ("undated", "event_datetime", "event_id")

# Maps each feed to its status, in ascending rank order.
STATUS_BY_FEED = {
    "created": "CREATED",
    "updated": "UPDATED",
    "booked": "BOOKED",
    "assigned": "ASSIGNED",
    "closed": "CLOSED",
    "offer_sent": "OFFERSENT",
    "installed": "INSTALLED",
}

# Fields to extract from each JSON column, as {output column: JSON path}.
_JSON_FIELDS = {
    "ownership": {"owner_user": "ownerUserId", "cost_center": "costCenter"},
    "integrations": {"id_easy_code": "altitudeContactProfile.id"},
    "property_data": {"current_alarm_system": "existingAlarm.currentAlarmSystem"},
}

# JSON columns from which only top-level keys are read. Flat objects in these skip JSON parsing.
_FLAT_JSON_COLUMNS = [
    name for name, fields in _JSON_FIELDS.items() if "." not in "".join(fields.values())
]


def _parse_json_sql(name: str) -> str:
    parsed = parse_json_sql(name, _JSON_FIELDS[name].values())
    return f"if(flat_{name}, NULL, {parsed})" if name in _FLAT_JSON_COLUMNS else parsed


def _json_field_sql(name: str, path: str) -> str:
    parsed = extract_json_text_sql(name, f"parsed_{name}", path)
    return (
        f"if(flat_{name}, {extract_flat_json_text_sql(name, path)}, {parsed})"
        if name in _FLAT_JSON_COLUMNS
        else parsed
    )


# Three projections: the first two add helper columns, and the last selects the typed output.
FLAT_JSON_FLAG_EXPRS = [
    f"{is_flat_object_sql(name)} AS flat_{name}" for name in _FLAT_JSON_COLUMNS
]
PARSED_JSON_EXPRS = [
    f"{_parse_json_sql(name)} AS parsed_{name}" for name in _JSON_FIELDS
]
TYPED_COLUMNS = (
    "event_id",
    "feed",
    "opportunity_number",
    "number_integration_id",
    f"{parse_id_sql('number_integration_id')} AS id_prospect",
    "event_datetime",
    "event_datetime IS NULL AS undated",
    *(
        f"{_json_field_sql(name, path)} AS {column}"
        for name, fields in _JSON_FIELDS.items()
        for column, path in fields.items()
    ),
    "opportunity_id AS id_opportunity",
    "unique_intender_id AS id_unique_intender",
    "status_name",
    "ownership_channel",
    "ownership_subchannel",
    "segment",
    "segment_subtype",
    "zip_code",
    f"coalesce({local_time_sql('lead_generation_datetime')}, creation_datetime)"
    " AS dh_prospect_creation",
    "upper(campaign_standard) AS ds_origin",
    "upper(acd_description) AS ds_acd",
    "booker_user",
    f"{local_time_sql('visit_appointment_date')} AS dh_visit_appointment",
    "end_construction_date AS dh_end_construction",
    "allocator_user",
    "installation_code",
    "installation_date AS dh_installation",
    "change_reason",
)

# Ingestion metadata on parsed events. These columns do not affect prospect state.
INGEST_METADATA_COLUMNS = ("bad_json", "proctime", "loaded_at")


def parse_events(raw_events: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Parse batch or streaming raw events into typed columns without dropping rows.

    Appointment and lead generation timestamps are converted to local time. All others stay in
    UTC, including the opportunity creation time when used as the fallback for a missing lead
    timestamp. `keep` lists additional input columns to pass through.
    """
    bad_json = " OR ".join(map(is_malformed_sql, _JSON_FIELDS))
    return (
        raw_events.withColumn("loaded_at", parse_load_stamp("proctime"))
        .selectExpr("*", *FLAT_JSON_FLAG_EXPRS)
        .selectExpr("*", *PARSED_JSON_EXPRS, f"{bad_json} AS bad_json")
        .selectExpr(*TYPED_COLUMNS, *INGEST_METADATA_COLUMNS, *keep)
    )


def event_struct_when(condition: str, fields: Sequence[str] = ()) -> Column:
    """Return a struct of the event sort key and `fields` if the SQL condition is true, else null.

    Its `max` is the latest matching event, so one aggregation can select the latest event for
    several conditions.
    """
    columns_sql = ", ".join(dict.fromkeys([*EVENT_ORDER, *fields]))
    return expr(f"CASE WHEN {condition} THEN struct({columns_sql}) END")


def get_latest_events(events: DataFrame) -> DataFrame:
    """Return the latest event per prospect and feed.

    Closures often lack a prospect id, so they are deduplicated by opportunity instead.
    """
    is_closure = col("feed") == "closed"
    dedup_keys = [
        "feed",
        when(is_closure, col("opportunity_number")),
        when(~is_closure, col("id_prospect")),
    ]
    valid_events = events.filter(is_closure | isnotnull("id_prospect"))
    return latest_per_key(valid_events, dedup_keys, "event_datetime", "event_id")
