"""Map closures to prospects. A closure references an opportunity; its prospect id is optional."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from funnelhouse.models.events import event_struct_when
from funnelhouse.operators.joins import join_skewed

# Events that link an opportunity to prospects.
IS_OPPORTUNITY_LINK = "feed IN ('created', 'closed') AND opportunity_number IS NOT NULL"

# A closure that merged its opportunity into an overlapping one.
IS_DUE_TO_OPPORTUNITY = (
    "feed = 'closed' AND contains(change_reason, 'Due to Opp') "
    "AND number_integration_id IS NOT NULL"
)


def get_prospect_closures(events: DataFrame, fields: Sequence[str] = ()) -> DataFrame:
    """Aggregate the closures of created opportunities to one row per affected prospect.

    - `creation`: the prospect's latest created event on a closed opportunity, with that
      opportunity's latest closure and its `fields` as `creation.closed`.
    - `due_to_opp`: whether any opportunity it was created on was closed as an overlap.
    - `owns_closure`, `dh_closed_event`: whether any closure applies to it, and the latest time. A
      closure applies to its `id_prospect` or, if that is null, to all its opportunity's prospects.

    Closures are pre-aggregated to one row per opportunity to avoid join fan-out.
    """
    link_events = events.filter(IS_OPPORTUNITY_LINK)
    is_unassigned_closure = "feed = 'closed' AND id_prospect IS NULL"
    closed_opportunities = (
        link_events.withColumn(
            "closed", event_struct_when("feed = 'closed'", ["id_prospect", *fields])
        )
        .groupBy("opportunity_number")
        .agg(
            F.max("closed").alias("closed"),
            expr(
                "bool_or(feed = 'created' AND id_prospect IS NOT NULL) AS was_created"
            ),
            expr(f"bool_or({IS_DUE_TO_OPPORTUNITY}) AS due_to_opp"),
            expr(f"bool_or({is_unassigned_closure}) AS has_unnamed"),
            expr(
                f"max(event_datetime) FILTER (WHERE {is_unassigned_closure}) AS last_unnamed"
            ),
        )
        .filter("was_created AND closed IS NOT NULL")
    )
    return (
        join_skewed(
            link_events.filter("id_prospect IS NOT NULL"),
            closed_opportunities,
            ["opportunity_number"],
        )
        .withColumn("creation", event_struct_when("feed = 'created'", ["closed"]))
        .groupBy("id_prospect")
        .agg(
            F.max("creation").alias("creation"),
            expr("bool_or(feed = 'created' AND due_to_opp) AS due_to_opp"),
            expr("bool_or(feed = 'closed' OR has_unnamed) AS owns_closure"),
            expr(
                "max(if(feed = 'closed', event_datetime, last_unnamed)) AS dh_closed_event"
            ),
        )
    )


def get_last_closure_times(events: DataFrame) -> DataFrame:
    """Return each prospect's last closure time, filling null prospect ids from the opportunity."""
    return (
        get_prospect_closures(events)
        .filter("owns_closure")
        .select("id_prospect", "dh_closed_event")
    )
