"""Resolve each prospect's cost centre, replacing a placeholder with the last regular one."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, expr, when

from funnelhouse.models.events import EVENT_ORDER, event_struct_when
from funnelhouse.operators.ranking import top_n_per_key
from funnelhouse.operators.sequences import previous_value, with_running_aggregates
from funnelhouse.sources.scratch import materialize

# Placeholder cost centres. The second is a placeholder only when set by tele-sales or an overlap.
PARKING_CENTER = "89"
TELESALES_CENTER = "892"

# The owner under which tele-sales creates prospects and sends offers.
TELESALES_OWNER = "TLVANU"
IS_TELESALES_EVENT = (
    f"feed IN ('created', 'offer_sent') AND upper(owner_user) = '{TELESALES_OWNER}'"
)


def _regular_cost_center() -> Column:
    cost_center = col("cost_center")
    return when(~cost_center.isin(PARKING_CENTER, TELESALES_CENTER), cost_center)


def select_ownership_updates(events: DataFrame) -> DataFrame:
    """Select the prospect id, ordering columns and cost centre of updates with a prospect id."""
    updates = events.filter("feed = 'updated' AND id_prospect IS NOT NULL")
    return updates.select("id_prospect", *EVENT_ORDER, "cost_center")


def with_prior_cost_center(updates: DataFrame) -> DataFrame:
    """Deduplicate updates and add the prospect's last regular cost centre before each one."""
    return with_running_aggregates(
        materialize(updates.distinct()),
        ["id_prospect"],
        EVENT_ORDER,
        prev_cost_center=previous_value(_regular_cost_center()),
    )


def last_updates(updates: DataFrame) -> DataFrame:
    """Return each prospect's latest update (`updated`) and last regular one before it (`prior`).

    Both are among the two latest updates with a regular cost centre and the two latest without, so
    four rows per prospect are enough and its full history never needs sorting.
    """
    ranked_updates = top_n_per_key(
        updates.distinct().withColumn("is_real", _regular_cost_center().isNotNull()),
        ["id_prospect", "is_real"],
        [desc(column) for column in EVENT_ORDER],
        places=2,
    )
    fields = ["cost_center", "is_real"]
    return (
        ranked_updates.groupBy("id_prospect")
        .agg(
            F.max(event_struct_when("place = 1", fields)).alias("updated"),
            F.max(event_struct_when("is_real AND place = 1", fields)).alias(
                "last_real"
            ),
            F.max(event_struct_when("is_real AND place = 2", fields)).alias(
                "real_before"
            ),
        )
        .withColumn("prior", expr("if(updated.is_real, real_before, last_real)"))
        .select("id_prospect", "updated", "prior")
    )


def explode_last_updates(aggregated_updates: DataFrame) -> DataFrame:
    """Explode `last_updates` output into update rows. No other history can affect later results."""
    updates = aggregated_updates.selectExpr(
        "id_prospect", "inline(array_compact(array(updated, prior)))"
    )
    return updates.select("id_prospect", *EVENT_ORDER, "cost_center")


def resolve_cost_center(
    actual: Column, prior: Column, moved_by_process: Column
) -> Column:
    """Return the `actual` cost centre, or `prior` if non-null and `actual` is a placeholder."""
    is_placeholder = (actual == PARKING_CENTER) | (
        (actual == TELESALES_CENTER) & moved_by_process
    )
    return coalesce(when(is_placeholder, prior), actual)
