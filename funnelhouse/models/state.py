"""Current state of each prospect, aggregated from the seven lifecycle feeds.

A single group-by on the prospect selects the latest event of each feed, so wide rows are shuffled
once and partial aggregation reduces a hot key to one row per input partition. Closures and updates
are aggregated separately on narrow rows and are already partitioned by prospect when joined.
"""

from collections.abc import Callable, Iterable, Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, greatest, isnotnull, lit, when

from funnelhouse.functions.columns import as_flag
from funnelhouse.functions.times import to_local_time
from funnelhouse.models.closures import (
    IS_DUE_TO_OPPORTUNITY,
    IS_OPPORTUNITY_LINK,
    get_prospect_closures,
)
from funnelhouse.models.cost_centers import (
    IS_TELESALES_EVENT,
    explode_last_updates,
    last_updates,
    select_ownership_updates,
    resolve_cost_center,
)
from funnelhouse.models.events import (
    INGEST_METADATA_COLUMNS,
    EVENT_ORDER,
    STATUS_BY_FEED,
    event_struct_when,
)
from funnelhouse.models.impact import Scope
from funnelhouse.operators.projections import with_columns_no_pushdown
from funnelhouse.operators.ranking import latest_per_key

LIFECYCLE_COLUMNS = """
    id_prospect opportunity_number prospect_status status_name dh_status closing_reason dh_closing
    dh_last_modification dh_prospect_creation
""".split()

COST_CENTER_COLUMNS = """
    opportunity_number id_prospect ownership_subchannel actual_cost_center previous_cost_center
    is_tlvanu_flg is_due_to_opp_flg cost_center
""".split()

CURRENT_STATE_COLUMNS = """
    id_opportunity opportunity_number id_prospect id_unique_intender id_easy_code prospect_status
    dh_prospect_creation dh_last_modification ownership_channel ownership_subchannel segment
    segment_subtype zip_code current_alarm_system booker_user assigned_user allocator_user
    cost_center dh_visit_appointment dh_end_construction installation_code dh_installation
    ds_origin ds_acd grupo_ln status_name dh_status closing_reason dh_closing
""".split()

ALL_STATE_COLUMNS = list(dict.fromkeys(CURRENT_STATE_COLUMNS + COST_CENTER_COLUMNS))

# ACD names of the partner business lines, flagged by `grupo_ln`.
PARTNER_LINE_ACDS = ("OFFLINE SEGUROS", "ALIANZAS RETAIL")

# State columns coalesced from the latest events, with sources as feed.field in priority order.
_COALESCE_SOURCES = {
    "id_opportunity": ["created.id_opportunity"],
    "opportunity_number": ["created.opportunity_number"],
    "id_unique_intender": ["created.id_unique_intender"],
    "id_easy_code": ["created.id_easy_code"],
    "dh_prospect_creation": ["created.dh_prospect_creation"],
    "ownership_channel": ["created.ownership_channel"],
    "ownership_subchannel": ["created.ownership_subchannel"],
    "current_alarm_system": ["created.current_alarm_system"],
    "ds_origin": ["created.ds_origin"],
    "ds_acd": ["created.ds_acd"],
    "segment": ["created.segment", "booked.segment"],
    "segment_subtype": ["created.segment_subtype", "booked.segment_subtype"],
    "zip_code": [
        "created.zip_code",
        "booked.zip_code",
        "assigned.zip_code",
        "offer_sent.zip_code",
    ],
    "booker_user": ["booked.booker_user"],
    "dh_visit_appointment": ["booked.dh_visit_appointment"],
    "dh_end_construction": ["booked.dh_end_construction"],
    "allocator_user": ["assigned.allocator_user"],
    "installation_code": ["installed.installation_code"],
    "dh_installation": ["installed.dh_installation"],
    "closing_reason": ["closed.change_reason"],
    "dh_closing": ["closed.event_datetime"],
    "assigned_user": [
        "created.owner_user",
        "booked.booker_user",
        "installed.owner_user",
        "closed.owner_user",
    ],
    "status_name": [
        "installed.status_name",
        "offer_sent.status_name",
        "closed.status_name",
        "assigned.status_name",
        "booked.status_name",
    ],
    "dh_status": [
        "installed.dh_installation",
        "closed.event_datetime",
        "assigned.event_datetime",
        "booked.event_datetime",
    ],
    "actual_cost_center": [
        "created.cost_center",
        "assigned.cost_center",
        "updated.cost_center",
    ],
    "previous_cost_center": ["updated.cost_center"],
}

# Additional fields per feed that the closure and telesales predicates read from every event.
_PREDICATE_FIELDS = {
    "closed": ["opportunity_number", "number_integration_id"],
    "offer_sent": ["owner_user"],
}


def _prospect_status() -> Column:
    """Return the highest status reached. A closure without `id_prospect` does not set CLOSED."""
    status_sources = {feed: feed for feed in STATUS_BY_FEED} | {
        "closed": "closed.id_prospect"
    }
    highest_first = reversed(STATUS_BY_FEED.items())
    return coalesce(
        *(when(isnotnull(status_sources[feed]), name) for feed, name in highest_first)
    )


def _last_modification() -> Column:
    timestamp_columns = [f"{feed}.event_datetime" for feed in STATUS_BY_FEED]
    return to_local_time(greatest(*timestamp_columns, "dh_closed_event"))


def _cost_center() -> Column:
    return resolve_cost_center(
        actual=coalesce(*_COALESCE_SOURCES["actual_cost_center"]),
        prior=col("prior.cost_center"),
        moved_by_process=expr("by_telesales OR due_to_opp"),
    )


def _partner_line_flag() -> Column:
    return as_flag(col("created.ds_acd").isin(*PARTNER_LINE_ACDS))


# Derived state columns, each mapped to its expression builder and required feeds or fields.
_DERIVED_COLUMNS: dict[str, tuple[Callable[[], Column], Iterable[str]]] = {
    "prospect_status": (_prospect_status, STATUS_BY_FEED),
    "dh_last_modification": (_last_modification, STATUS_BY_FEED),
    "cost_center": (
        _cost_center,
        [*_COALESCE_SOURCES["actual_cost_center"], "offer_sent"],
    ),
    "grupo_ln": (_partner_line_flag, ["created.ds_acd"]),
    "is_tlvanu_flg": (lambda: as_flag(col("by_telesales")), ["offer_sent"]),
    "is_due_to_opp_flg": (lambda: as_flag(col("due_to_opp")), ["closed"]),
    "is_installed": (lambda: isnotnull("installed"), ["installed"]),
}


def prospect_state(
    events: DataFrame,
    columns: Sequence[str] = ALL_STATE_COLUMNS,
    scope: Scope | None = None,
) -> DataFrame:
    """Return the requested state columns, with one row per prospect that has a created event.

    Only the latest event of each feed is used; its nulls are never filled from older events.
    `columns` accepts any of `ALL_STATE_COLUMNS`, plus the boolean `is_installed`, which is much
    cheaper to compute than the full status.

    Only the feeds and fields required by `columns` are read. Spark cannot infer this pruning from
    a downstream select. Similarly, `scope` avoids parsing and shuffling other prospects' events.
    """
    coalesced = {
        name: _COALESCE_SOURCES[name] for name in columns if name in _COALESCE_SOURCES
    }
    derived = {
        name: _DERIVED_COLUMNS[name] for name in columns if name in _DERIVED_COLUMNS
    }

    scoped, linked = (
        (scope.own_events(events), scope.linked_events(events))
        if scope
        else [events] * 2
    )
    state = _pivot_latest_events(scoped, linked, columns).selectExpr(
        "*",
        *(
            f"coalesce({', '.join(fields)}) AS {name}"
            for name, fields in coalesced.items()
        ),
    )
    state = with_columns_no_pushdown(
        state, **{name: build() for name, (build, _) in derived.items()}
    )
    return (scope.restrict(state) if scope else state).selectExpr(*columns)


def get_required_fields(columns: Sequence[str]) -> dict[str, list[str]]:
    """Map each feed required by `columns` to the fields read from its latest event."""
    coalesce_sources = (
        _COALESCE_SOURCES[name] for name in columns if name in _COALESCE_SOURCES
    )
    derived_sources = (
        _DERIVED_COLUMNS[name][1] for name in columns if name in _DERIVED_COLUMNS
    )
    fields_by_feed: dict[str, list[str]] = {}
    for source in dict.fromkeys(
        chain(["created"], *coalesce_sources, *derived_sources)
    ):
        feed, *field = source.split(".")
        fields_by_feed.setdefault(feed, []).extend(field)
    return fields_by_feed


def mask_unused_fields(events: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Null out the fields of each parsed event that the state model does not read from its feed.

    Most feeds repeat the opportunity attributes, which are only read from the created event.
    `keep` lists additional columns to pass through unchanged.
    """
    required = get_required_fields(ALL_STATE_COLUMNS)
    required = {
        feed: [*fields, *_PREDICATE_FIELDS.get(feed, ())]
        for feed, fields in required.items()
    }

    def build_mask_expr(name: str) -> str:
        if name in ("feed", "id_prospect", *EVENT_ORDER, *keep):
            return name
        feeds = ", ".join(
            f"'{feed}'" for feed, fields in required.items() if name in fields
        )
        return f"if(feed IN ({feeds}), {name}, NULL) AS {name}"

    return events.selectExpr(
        *map(build_mask_expr, events.drop(*INGEST_METADATA_COLUMNS).columns)
    )


def compact_events(events: DataFrame) -> DataFrame:
    """Reduce the history to a subset that yields the same state, even after new events arrive.

    Keeps two updates per prospect. Other feeds are deduplicated to the latest event per prospect,
    feed and every other attribute the state depends on: the opportunity, the telesales and
    due-to-opportunity flags, and whether a closure is dated.
    """
    is_stage_event = col("feed").isin(*STATUS_BY_FEED) & (col("feed") != "updated")
    has_key = expr(
        "id_prospect IS NOT NULL OR feed = 'closed' AND opportunity_number IS NOT NULL"
    )
    dedup_keys = {
        "_opportunity": expr(f"if({IS_OPPORTUNITY_LINK}, opportunity_number, NULL)"),
        "_flagged": expr(f"({IS_TELESALES_EVENT} OR {IS_DUE_TO_OPPORTUNITY}) IS TRUE"),
        "_undated_closure": expr("feed = 'closed' AND undated"),
    }
    stages = mask_unused_fields(events.filter(is_stage_event & has_key)).withColumns(
        dedup_keys
    )
    latest = latest_per_key(
        stages, ["feed", "id_prospect", *dedup_keys], "event_datetime", "event_id"
    )
    updates = explode_last_updates(last_updates(select_ownership_updates(events)))
    updates = updates.withColumn("feed", lit("updated"))
    return latest.drop(*dedup_keys).unionByName(updates, allowMissingColumns=True)


def _pivot_latest_events(
    events: DataFrame, linked_events: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return one row per created prospect, with the latest event of each required feed as a struct.

    Closures come from `linked_events`, which must contain all events for these prospects'
    opportunities.
    """
    fields = get_required_fields(columns)
    closures = get_prospect_closures(linked_events, fields.pop("closed", []))
    # Cost centers need more than the latest update. Otherwise, treat updates like any other feed.
    needs_update_history = bool(fields.get("updated"))
    if needs_update_history:
        del fields["updated"]

    latest = (
        events.filter(col("feed").isin(*fields) & isnotnull("id_prospect"))
        .withColumns(
            {
                feed: event_struct_when(f"feed = '{feed}'", names)
                for feed, names in fields.items()
            }
        )
        .groupBy("id_prospect")
        .agg(
            *(expr(f"max({feed}) AS {feed}") for feed in fields),
            expr(f"bool_or({IS_TELESALES_EVENT}) AS by_telesales"),
        )
        .filter("created IS NOT NULL")
    )
    if needs_update_history:
        latest = latest.join(
            last_updates(select_ownership_updates(events)), "id_prospect", "left"
        )
    # A closure matches only through the opportunity of the latest created event. Spark eliminates
    # this join if none of its columns are used.
    closed = expr(
        "CASE WHEN creation.event_id = created.event_id THEN creation.closed END"
    )
    return latest.join(closures, "id_prospect", "left").withColumn("closed", closed)
