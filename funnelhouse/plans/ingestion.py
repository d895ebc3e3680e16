"""Ingestion of the lifecycle feeds as typed events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if, isnull

from funnelhouse.models.events import parse_events
from funnelhouse.sources.readers import read_source
from funnelhouse.sources.scratch import create_scratch_dir
from funnelhouse.sources.tables import KeyedTable

INGESTED_COLUMNS = """
    event_id feed opportunity_number id_prospect event_datetime owner_user cost_center
    id_easy_code current_alarm_system bad_json loaded_at
""".split()


def events_ingest(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse ids, JSON fields and load timestamps, then write and return the deduplicated events.

    Writes the tables `typed_events`, partitioned by feed, and `ingest_report`, which counts each
    feed's invalid values. Invalid values become nulls and never fail the job.
    """
    output_dir = output_dir or create_scratch_dir(spark)
    parsed_df = parse_events(
        read_source(spark, source_dir, "opportunity_events")
    ).selectExpr(
        *INGESTED_COLUMNS,
        "id_prospect IS NULL AND number_integration_id IS NOT NULL AS unreadable_id",
    )
    table = KeyedTable(spark, f"{output_dir}/typed_events", ["event_id"])
    # Rows sharing an event id are exact duplicates, so distinct() leaves one row per id.
    table.replace(parsed_df.distinct(), partition_by="feed")
    # Empty partition values are read back as null. `feed` is never null, so restore them.
    stored_df = table.read().fillna({"feed": ""})
    ingest_report(spark, output_dir).replace(_count_invalid_values(stored_df))
    return stored_df.select(*INGESTED_COLUMNS)


def ingest_report(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the table of per-feed event and invalid-value counts written by `events_ingest`."""
    return KeyedTable(spark, f"{output_dir}/ingest_report", ["feed"])


def _count_invalid_values(events: DataFrame) -> DataFrame:
    return events.groupBy("feed").agg(
        count("*").alias("events"),
        count_if("unreadable_id").alias("unreadable_ids"),
        count_if("bad_json").alias("malformed_json"),
        count_if(isnull("loaded_at")).alias("unreadable_load_stamps"),
    )
