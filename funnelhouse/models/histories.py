"""Prospect status and cost centre history. Timestamps are UTC unless stated otherwise."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    count,
    desc,
    expr,
    get,
    inline,
    lit,
    nullifzero,
)

from funnelhouse.functions.columns import ColumnOrName, as_column
from funnelhouse.functions.times import to_local_time
from funnelhouse.models.events import STATUS_BY_FEED
from funnelhouse.models.staging import Staging
from funnelhouse.operators.merging import union_all
from funnelhouse.operators.projections import with_columns_no_pushdown
from funnelhouse.operators.ranking import first_per_key
from funnelhouse.operators.sequences import (
    max_before,
    next_value,
    previous_value,
    with_running_aggregates,
    sum_before,
)
from funnelhouse.sources.scratch import materialize

HAS_PROSPECT_AND_TIME = "id_prospect IS NOT NULL AND event_datetime IS NOT NULL"
_IS_COST_CENTER_FEED = "feed IN ('created', 'assigned', 'updated')"


def feed_to_status_rank(feed: ColumnOrName) -> Column:
    """Return the feed's 1-based status rank, or null for an unknown feed."""
    return nullifzero(array_position(lit(list(STATUS_BY_FEED)), as_column(feed))).cast(
        "int"
    )


def rank_to_status(rank: ColumnOrName) -> Column:
    """Return the status for a rank from `feed_to_status_rank`."""
    return get(lit(list(STATUS_BY_FEED.values())), as_column(rank) - 1)


def first_event_time_aggs() -> list[Column]:
    """Return an aggregate of the earliest event time for each feed, aliased to the feed name."""
    return [
        expr(f"min(event_datetime) FILTER (WHERE feed = '{feed}') AS {feed}")
        for feed in STATUS_BY_FEED
    ]


def get_stage_times(events: DataFrame) -> DataFrame:
    """Return each prospect's earliest event times, with one column per feed."""
    return (
        events.filter(HAS_PROSPECT_AND_TIME)
        .groupBy("id_prospect")
        .agg(*first_event_time_aggs())
    )


def build_status_periods(events: DataFrame) -> DataFrame:
    """Build the validity period of each prospect status; `valid_to` is exclusive.

    Status rank never decreases, so a status is valid from its first event until the first event
    of any higher status. This needs a single aggregation and no sort.
    """
    feeds = list(STATUS_BY_FEED)
    periods = (
        expr(
            f"struct('{STATUS_BY_FEED[feed]}' AS prospect_status, {feed} AS valid_from, "
            f"array_min(array({', '.join(feeds[rank:])})) AS valid_to)"
        )
        for rank, feed in enumerate(feeds, start=1)
    )
    return (
        get_stage_times(events)
        .select("id_prospect", inline(array(*periods)))
        .filter(
            "valid_from IS NOT NULL AND (valid_to IS NULL OR valid_from < valid_to)"
        )
    )


def status_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each prospect's lifecycle status history as validity periods."""
    return build_status_periods(Staging.over(spark, source_dir).events)


def cost_center_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each prospect's gap-free SCD Type 2 cost centre history; `valid_to` is exclusive."""
    events = Staging.over(spark, source_dir).events.filter(
        f"{HAS_PROSPECT_AND_TIME} AND {_IS_COST_CENTER_FEED}"
    )
    assignments = first_per_key(
        with_columns_no_pushdown(events, center=col("cost_center")).filter(
            "center IS NOT NULL"
        ),
        ["id_prospect", "event_datetime"],
        [desc("event_id")],
    ).selectExpr("id_prospect", "event_datetime AS valid_from", "center AS cost_center")
    window_args = (["id_prospect"], ["valid_from"])

    with_previous = with_running_aggregates(
        materialize(assignments), *window_args, before=previous_value("cost_center")
    )
    changes = materialize(
        with_previous.filter("cost_center IS DISTINCT FROM before").drop("before")
    )
    periods = with_running_aggregates(
        changes,
        *window_args,
        earlier=sum_before(lit(1)),
        valid_to=next_value("valid_from"),
    )
    return periods.selectExpr(
        "id_prospect",
        "int(earlier + 1) AS version",
        "cost_center",
        "valid_from",
        "valid_to",
    )


def status_at_contact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each prospect's status and cost centre as of the local time of each call.

    Calls and events are unioned into one timeline per prospect, and the state is forward-filled.
    """
    staging = Staging.over(spark, source_dir)
    calls = (
        staging.call_center.contacts("inbound_calls", "dialer_contacts")
        .filter("id_prospect <> 0 AND dh_campaign_entry IS NOT NULL")
        .groupBy("source_table", "id_prospect", col("dh_campaign_entry").alias("time"))
        .agg(count("*").alias("calls"))
    )
    events = staging.events.filter(HAS_PROSPECT_AND_TIME).select(
        "id_prospect",
        to_local_time("event_datetime").alias("time"),
        "event_id",
        feed_to_status_rank("feed").alias("rank"),
        expr(f"CASE WHEN {_IS_COST_CENTER_FEED} THEN cost_center END AS stated_center"),
    )
    # Events have a null `source_table`, so they sort before calls with the same timestamp.
    timeline = with_running_aggregates(
        materialize(union_all([calls, events.distinct()])),
        ["id_prospect"],
        ["time", "source_table", "event_id"],
        highest_rank=max_before("rank"),
        cost_center=previous_value("stated_center"),
    )
    return timeline.filter("calls IS NOT NULL").select(
        "source_table",
        "id_prospect",
        col("time").alias("dh_campaign_entry"),
        "calls",
        rank_to_status("highest_rank").alias("prospect_status"),
        "cost_center",
    )
