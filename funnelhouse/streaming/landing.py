"""Exactly-once ingestion and hourly monitoring of lifecycle events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, isnull, struct
from pyspark.sql.streaming import DataStreamWriter

from funnelhouse.functions.times import truncate_to_hour, interval
from funnelhouse.models.events import parse_events
from funnelhouse.operators.merging import union_all
from funnelhouse.plans.ingestion import INGESTED_COLUMNS
from funnelhouse.sources.scratch import materialize
from funnelhouse.sources.tables import AppendTable, MicroBatch, KeyedTable
from funnelhouse.streaming.replay import ONE_RESTART, replay
from funnelhouse.streaming.sinks import for_each_batch, upsert_aggregate_updates

ACCEPTED, QUARANTINE = "accepted", "quarantine"

# Closed events don't need a prospect ID, because their opportunity identifies the prospects.
_HAS_VALID_KEY = (
    "id_prospect IS NOT NULL OR feed = 'closed' AND opportunity_number IS NOT NULL"
)

LATE_AFTER_HOURS = 24


def get_landed_table(
    spark: SparkSession, output_dir: str, destination: str
) -> AppendTable:
    """Return the `ACCEPTED` or `QUARANTINE` table written by `land_events`."""
    return AppendTable(spark, f"{output_dir}/{destination}")


def land_events(raw_events: DataFrame, output_dir: str) -> DataStreamWriter:
    """Parse, deduplicate and append events.

    Events without a valid key are quarantined along with their raw row.
    """
    accepted = get_landed_table(raw_events.sparkSession, output_dir, ACCEPTED)
    quarantine = get_landed_table(raw_events.sparkSession, output_dir, QUARANTINE)
    events = (
        parse_events(raw_events.withColumn("raw", struct("*")), keep=["raw"])
        .selectExpr(*INGESTED_COLUMNS, f"if({_HAS_VALID_KEY}, NULL, raw) AS raw")
        .dropDuplicates(["event_id"])
    )

    def route_events(batch_df: DataFrame, batch: MicroBatch) -> None:
        new_events = materialize(batch_df)
        accepted.append(new_events.filter("raw IS NULL").drop("raw"), batch)
        quarantine.append(new_events.filter("raw IS NOT NULL"), batch)

    return for_each_batch(events, output_dir, route_events)


def stream_event_landing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replay the events through `land_events`, and return each with its destination table."""
    output_dir = replay(
        spark, source_dir, ["opportunity_events"], land_events, ONE_RESTART
    )
    columns = (
        "event_id",
        "feed",
        "id_prospect",
        "opportunity_number",
        "event_datetime",
        "loaded_at",
    )
    return union_all(
        get_landed_table(spark, output_dir, name)
        .read()
        .selectExpr(*columns, f"'{name}' AS destination")
        for name in (ACCEPTED, QUARANTINE)
    )


def get_hourly_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the table written by `count_hourly`."""
    return KeyedTable(
        spark, f"{output_dir}/hourly_stage_counts", ["feed", "hour_start"]
    )


def count_hourly(raw_events: DataFrame, output_dir: str) -> DataStreamWriter:
    """Count events per feed and event-time hour (UTC). Late events update their hour's counts."""
    is_late = col("loaded_at") > col("event_datetime") + interval(
        hours=LATE_AFTER_HOURS
    )
    hourly_counts = (
        parse_events(raw_events)
        .filter("event_datetime IS NOT NULL")
        .select("event_id", "feed", "event_datetime", "id_prospect", "loaded_at")
        .dropDuplicates(["event_id"])
        .groupBy("feed", truncate_to_hour("event_datetime").alias("hour_start"))
        .agg(
            count("*").alias("events"),
            count_if(is_late).alias("late_events"),
            count_if(isnull("id_prospect")).alias("keyless_events"),
        )
    )
    return upsert_aggregate_updates(
        hourly_counts, output_dir, get_hourly_table(raw_events.sparkSession, output_dir)
    )


def stream_hourly_stage_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replay the events through `count_hourly`, and return the published hourly counts."""
    output_dir = replay(spark, source_dir, ["opportunity_events"], count_hourly)
    return get_hourly_table(spark, output_dir).read()
