"""Streaming jobs that maintain each prospect's status, cost centre and fact row."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, get, struct
from pyspark.sql.streaming import DataStreamWriter

from funnelhouse.functions.times import to_local_time
from funnelhouse.models.call_center import CallCenter
from funnelhouse.models.consolidation import Needs
from funnelhouse.models.contacts import CALL_DETAILS, map_to_contacts
from funnelhouse.models.cost_centers import (
    explode_last_updates,
    last_updates,
    select_ownership_updates,
)
from funnelhouse.models.events import STATUS_BY_FEED, parse_events
from funnelhouse.models.histories import (
    first_event_time_aggs,
    rank_to_status,
    feed_to_status_rank,
)
from funnelhouse.models.state import mask_unused_fields
from funnelhouse.models.stored import StoredModels
from funnelhouse.operators.joins import prefilter_by_keys
from funnelhouse.operators.merging import union_all
from funnelhouse.plans.facts import FACT_KEY, VISIT_CRITERIA_FACT, Fact
from funnelhouse.plans.repair import get_last_synced_position, merge_changes
from funnelhouse.sources.readers import (
    read_next_deliveries,
    read_source,
    stream_new_paths,
    stream_source,
)
from funnelhouse.sources.schemas import (
    CAMPAIGN_SOURCES,
    EVENTS,
    LEAD_MASTERS,
    LEAD_SOURCES,
)
from funnelhouse.sources.scratch import materialize, create_scratch_dir, scratch_scope
from funnelhouse.sources.tables import MicroBatch, KeyedTable
from funnelhouse.streaming.replay import (
    ONE_RESTART,
    LandingZone,
    split_by_load_time,
    replay,
)
from funnelhouse.streaming.sinks import for_each_batch, upsert_aggregate_updates

STATUS_TABLE = "lifecycle_status"
UPDATES_TABLE = "last_updates"


def get_prospect_table(spark: SparkSession, output_dir: str, name: str) -> KeyedTable:
    """Return the named output table, which has one row per prospect."""
    return KeyedTable(spark, f"{output_dir}/{name}", [FACT_KEY])


def track_status(raw_events: DataFrame, output_dir: str) -> DataStreamWriter:
    """Track each prospect's furthest stage, when it was reached, and its last event (local times).

    State consists only of min/max aggregates, so event order and duplicates have no effect.
    """
    progress = (
        parse_events(raw_events)
        .withColumn("rank", feed_to_status_rank("feed"))
        .dropna(subset=["id_prospect", "rank"])
        .groupBy("id_prospect")
        .agg(
            F.max("rank").alias("rank"),
            F.max("event_datetime").alias("last"),
            *first_event_time_aggs(),
        )
    )
    statuses = progress.select(
        "id_prospect",
        rank_to_status("rank").alias("prospect_status"),
        to_local_time(get(array(*STATUS_BY_FEED), col("rank") - 1)).alias(
            "status_since"
        ),
        to_local_time("last").alias("last_event"),
    )
    table = get_prospect_table(raw_events.sparkSession, output_dir, STATUS_TABLE)
    return upsert_aggregate_updates(statuses, output_dir, table)


def stream_lifecycle_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replay the events through `track_status`, and return the published statuses."""
    output_dir = replay(spark, source_dir, ["opportunity_events"], track_status)
    return get_prospect_table(spark, output_dir, STATUS_TABLE).read()


def track_cost_center(raw_events: DataFrame, output_dir: str) -> DataStreamWriter:
    """Track each prospect's latest update and the last valid cost centre before it.

    Those two updates are the only history needed, so each batch is aggregated together with the
    stored pair for each affected prospect.
    """
    table = get_prospect_table(raw_events.sparkSession, output_dir, UPDATES_TABLE)

    def upsert_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        updates = materialize(batch_df)
        if table.exists():
            existing = prefilter_by_keys(
                table.read(), updates.select("id_prospect").distinct()
            )
            updates = explode_last_updates(existing).unionByName(updates)
        table.merge(last_updates(updates), batch, check_keys=False)

    return for_each_batch(
        select_ownership_updates(parse_events(raw_events)), output_dir, upsert_batch
    )


def stream_cost_center(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replay the events through `track_cost_center`, and return the published cost centres."""
    output_dir = replay(spark, source_dir, ["opportunity_events"], track_cost_center)
    stored = get_prospect_table(spark, output_dir, UPDATES_TABLE).read()
    return stored.selectExpr(
        "id_prospect",
        "updated.event_id",
        "updated.event_datetime",
        "updated.cost_center AS raw_cost_center",
        "prior.cost_center AS prev_cost_center",
    )


def maintain_fact(
    raw_events: DataFrame,
    output_dir: str,
    source_dir: str,
    fact: Fact = VISIT_CRITERIA_FACT,
    raw_leads: Mapping[str, DataFrame] | None = None,
) -> DataStreamWriter:
    """Incrementally update a fact table to match a full rebuild from all data delivered so far.

    Each batch is applied to the stored models, along with new files and master data changes in
    `source_dir`, and the changed fact rows are merged. Any new file there triggers a batch, even
    without new events. `raw_leads` can supply all four lead sources in that directory as streams.
    """
    spark = raw_events.sparkSession
    dependencies = Needs.of(fact.columns)
    models = StoredModels(spark, f"{output_dir}/models")
    table = get_prospect_table(spark, output_dir, fact.name)
    streams = [raw_events]
    passthrough_columns = ["contacts"] if raw_leads else []
    if raw_leads:
        contacts = union_all(
            map_to_contacts(raw_leads[name], name) for name in LEAD_SOURCES
        )
        streams.append(
            contacts.drop(*CALL_DETAILS).select(struct("*").alias("contacts"))
        )
    if dependencies.masters:
        watched_sources = [
            *dependencies.masters,
            *CAMPAIGN_SOURCES,
            *(() if raw_leads else LEAD_SOURCES),
        ]
        streams.append(stream_new_paths(spark, source_dir, watched_sources))

    def process_batch(batch_df: DataFrame, _batch: MicroBatch) -> None:
        # Incremental deliveries have few files, so rebalance to parallelize parsing and writing.
        input_df = batch_df.hint("rebalance") if table.exists() else batch_df
        parsed_df = materialize(
            mask_unused_fields(
                parse_events(input_df, passthrough_columns), passthrough_columns
            )
        )
        new_data = {
            column: parsed_df.dropna(subset=column).select(f"{column}.*")
            for column in passthrough_columns
        }
        new_data["events"] = parsed_df.dropna(subset="feed").drop(*passthrough_columns)
        call_center = CallCenter(spark, source_dir)
        models.catch_up(call_center, fact.columns, **new_data)
        if changes := models.changes(
            call_center, fact.columns, get_last_synced_position(fact, table)
        ):
            merge_changes(fact, table, changes)

    return for_each_batch(union_all(streams), output_dir, process_batch)


def stream_visit_fact_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replay the events through `maintain_fact`, and return the visit-criteria fact."""
    job = partial(maintain_fact, source_dir=source_dir)
    return _read_criteria_fact(
        spark, replay(spark, source_dir, [EVENTS], job, ONE_RESTART)
    )


def stream_fact_live_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deliver master data, events and leads to a running `maintain_fact`, and return its fact.

    The initial load is followed by the next master data delivery, then the remaining events, and
    finally the remaining leads. The job is never restarted.
    """
    streamed_sources = [EVENTS, *LEAD_SOURCES]
    output_dir = create_scratch_dir(spark)
    initial, remaining = split_by_load_time(
        spark, source_dir, streamed_sources, ONE_RESTART
    )
    deliveries = [
        {
            **initial,
            **{name: read_source(spark, source_dir, name) for name in LEAD_MASTERS},
        },
        read_next_deliveries(spark, source_dir, LEAD_MASTERS),
        {EVENTS: remaining[EVENTS]},
        {name: remaining[name] for name in LEAD_SOURCES},
    ]
    with scratch_scope():
        landing = LandingZone(spark, deliveries)
        next(delivery_steps := landing.deliver())
        streams = {
            name: stream_source(spark, landing.folder, name)
            for name in streamed_sources
        }
        query = maintain_fact(
            streams[EVENTS], output_dir, landing.folder, raw_leads=streams
        ).start()
        try:
            query.processAllAvailable()
            for _ in delivery_steps:
                query.processAllAvailable()
        finally:
            query.stop()
    return _read_criteria_fact(spark, output_dir)


def _read_criteria_fact(spark: SparkSession, output_dir: str) -> DataFrame:
    stored = get_prospect_table(spark, output_dir, VISIT_CRITERIA_FACT.name).read()
    return stored.selectExpr(*VISIT_CRITERIA_FACT.columns)
