"""Incremental sessionization of streamed dialer contacts, per person."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import isnull
from pyspark.sql.streaming import DataStreamWriter

from funnelhouse.functions.times import interval
from funnelhouse.models.contacts import ABANDONED_CAMPAIGN, HAS_CONTACT_CODE
from funnelhouse.operators.joins import join_skewed
from funnelhouse.operators.merging import TOMBSTONE_COLUMN
from funnelhouse.operators.spans import merge_spans
from funnelhouse.sources.tables import MicroBatch, KeyedTable
from funnelhouse.streaming.replay import replay
from funnelhouse.streaming.sinks import for_each_batch

SESSION_GAP_MINUTES = 30


def sessions_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the `track_sessions` table: one row per code and session, from `start` to `end`."""
    return KeyedTable(
        spark, f"{output_dir}/contact_sessions", ["id_easy_code", "start"]
    )


def track_sessions(dialer_rows: DataFrame, output_dir: str) -> DataStreamWriter:
    """Group each person's contacts into sessions, split by inactivity gaps of over 30 minutes.

    Each new contact is a zero-length session that is merged with nearby stored sessions. A late
    contact can therefore extend a session or join two, and superseded sessions are deleted.
    Without a watermark, Spark's built-in session window would rewrite every session in every batch.
    """
    table = sessions_table(dialer_rows.sparkSession, output_dir)
    contact_spans = dialer_rows.selectExpr(
        "perfildirectorio AS id_easy_code",
        "fentradacampana AS start",
        "fentradacampana AS end",
        "1L AS contacts",
        f"if(campania = '{ABANDONED_CAMPAIGN}', 1L, 0L) AS abandoned",
    ).filter(f"{HAS_CONTACT_CODE} AND start IS NOT NULL")

    def sessionize(spans: DataFrame) -> DataFrame:
        gap = interval(minutes=SESSION_GAP_MINUTES)
        return merge_spans(spans, "id_easy_code", gap, ["contacts", "abandoned"])

    def upsert_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        if table.exists():
            nearby_sessions = _filter_nearby_sessions(table.read(), batch_df)
            changes = (
                sessionize(nearby_sessions.unionByName(batch_df))
                .join(nearby_sessions.select(*table.keys), table.keys, "full")
                .withColumn(TOMBSTONE_COLUMN, isnull("end"))
            )
        else:
            changes = sessionize(batch_df)
        table.merge(changes, batch, check_keys=False)

    return for_each_batch(contact_spans, output_dir, upsert_batch)


def _filter_nearby_sessions(sessions: DataFrame, contact_spans: DataFrame) -> DataFrame:
    """Return sessions overlapping the time range of their code's new contacts, padded by the gap."""
    gap = interval(minutes=SESSION_GAP_MINUTES)
    time_bounds = contact_spans.groupBy("id_easy_code").agg(
        (F.min("start") - gap).alias("reach_start"),
        (F.max("end") + gap).alias("reach_end"),
    )
    return (
        join_skewed(sessions, time_bounds, ["id_easy_code"])
        .filter("end >= reach_start AND start <= reach_end")
        .select(*sessions.columns)
    )


def stream_contact_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replay the dialer contacts through `track_sessions`, and return the stored sessions."""
    output_dir = replay(spark, source_dir, ["dialer_contacts"], track_sessions)
    stored = sessions_table(spark, output_dir).read()
    return stored.withColumnsRenamed({"start": "first_contact", "end": "last_contact"})
