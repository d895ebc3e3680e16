"""Streaming jobs that enrich inbound calls and match them to prospects."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from funnelhouse.functions.parsing import parse_id
from funnelhouse.models.attribution import earliest_lead_time
from funnelhouse.models.call_center import CallCenter
from funnelhouse.models.contacts import HAS_CONTACT_CODE, map_to_contacts
from funnelhouse.models.events import parse_events
from funnelhouse.models.leads import LEAD_COLUMNS
from funnelhouse.operators.joins import join_many_to_many, prefilter_by_keys
from funnelhouse.operators.projections import with_columns_no_pushdown
from funnelhouse.session import run_concurrently
from funnelhouse.sources.scratch import materialize
from funnelhouse.sources.tables import AppendTable, MicroBatch
from funnelhouse.streaming.replay import ONE_RESTART, replay
from funnelhouse.streaming.sinks import for_each_batch, create_checkpointed_writer

LEADS_TABLE = "inbound_leads"
MATCHES_TABLE = "lead_matches"

_MATCH_COLUMNS = (
    "event_id dh_campaign_entry id_prospect id_easy_code dh_prospect_creation".split()
)


def enrich_inbound(
    calls: DataFrame, output_dir: str, source_dir: str
) -> DataStreamWriter:
    """Enrich inbound calls with master data as of the call date, and append them as leads."""
    call_center = CallCenter(calls.sparkSession, source_dir)
    leads = call_center.enrich(map_to_contacts(calls, "inbound_calls")).select(
        *LEAD_COLUMNS
    )
    writer = create_checkpointed_writer(leads, output_dir)
    return writer.format("parquet").option("path", f"{output_dir}/{LEADS_TABLE}")


def stream_lead_enrichment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replay the inbound calls through `enrich_inbound`, and return the stored leads."""
    job = partial(enrich_inbound, source_dir=source_dir)
    output_dir = replay(spark, source_dir, ["inbound_calls"], job, ONE_RESTART)
    return spark.read.parquet(f"{output_dir}/{LEADS_TABLE}")


def match_calls(
    raw_events: DataFrame, calls: DataFrame, output_dir: str
) -> DataStreamWriter:
    """Join created events to calls on contact code, and append each match exactly once.

    A call can precede the creation by up to 100 days or follow it without limit, so neither side's
    state can be evicted. A stream-stream join would put all calls for a hot key in one state
    partition. Instead, each side is stored in its own table, sorted by code, and each batch's new
    rows are matched to the other side with a skew-aware join.
    """
    spark = raw_events.sparkSession
    creations = with_columns_no_pushdown(
        parse_events(raw_events).filter("feed = 'created'"),
        id_easy_code=parse_id("id_easy_code"),
    ).select("event_id", "id_prospect", "dh_prospect_creation", "id_easy_code")
    call_times = map_to_contacts(calls, "inbound_calls").select(
        "id_easy_code", "dh_campaign_entry"
    )
    combined = creations.dropna().unionByName(
        call_times.dropna(), allowMissingColumns=True
    )
    creations_table = AppendTable(
        spark, f"{output_dir}/known_creations", _sort_by_contact_code
    )
    calls_table = AppendTable(spark, f"{output_dir}/known_calls", _sort_by_contact_code)
    matches_table = AppendTable(spark, f"{output_dir}/{MATCHES_TABLE}")

    def match_batch(rows: DataFrame, batch: MicroBatch) -> None:
        batch_df = materialize(rows)
        new_creations = _sort_by_contact_code(
            batch_df.filter("event_id IS NOT NULL").drop("dh_campaign_entry")
        )
        new_calls = _sort_by_contact_code(
            batch_df.filter("event_id IS NULL").select(*call_times.columns)
        )
        new_creations, new_calls = creations_table.append(
            new_creations, batch
        ), calls_table.append(new_calls, batch)
        creation_matches, call_matches = run_concurrently(
            spark,
            lambda: _pairs(new_creations, calls_table.read()),
            lambda: _pairs(new_calls, creations_table.read(without_batch=batch)),
        )
        matches_table.append(creation_matches.union(call_matches), batch)

    return for_each_batch(
        combined.filter(HAS_CONTACT_CODE).distinct(), output_dir, match_batch
    )


def _sort_by_contact_code(rows: DataFrame) -> DataFrame:
    return rows.orderBy("id_easy_code")


def _pairs(new_rows: DataFrame, stored_rows: DataFrame) -> DataFrame:
    """Join new rows to the other side's stored rows. A key range filter enables file skipping."""
    codes = new_rows.select("id_easy_code")
    min_code, max_code = codes.agg(F.min("id_easy_code"), F.max("id_easy_code")).first()
    candidates = stored_rows.filter(col("id_easy_code").between(min_code, max_code))
    return (
        join_many_to_many(
            new_rows,
            materialize(prefilter_by_keys(candidates, codes.distinct())),
            codes.columns,
        )
        .filter(col("dh_campaign_entry") >= earliest_lead_time())
        .select(*_MATCH_COLUMNS)
    )


def stream_lead_match(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replay events and inbound calls through `match_calls`, and return the stored matches."""
    output_dir = replay(
        spark, source_dir, ["opportunity_events", "inbound_calls"], match_calls
    )
    return AppendTable(spark, f"{output_dir}/{MATCHES_TABLE}").read()
