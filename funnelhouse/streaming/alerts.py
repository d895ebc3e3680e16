"""Alerts for booked visits that were not assigned within the SLA."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr
from pyspark.sql.streaming import DataStreamWriter

from funnelhouse.functions.times import timestamp_ntz_literal, interval
from funnelhouse.models.events import parse_events
from funnelhouse.models.histories import HAS_PROSPECT_AND_TIME
from funnelhouse.operators.joins import join_skewed, prefilter_by_keys
from funnelhouse.operators.merging import TOMBSTONE_COLUMN
from funnelhouse.sources.scratch import materialize
from funnelhouse.sources.tables import AppendTable, MicroBatch, KeyedTable
from funnelhouse.streaming.replay import replay
from funnelhouse.streaming.sinks import for_each_batch

ASSIGNMENT_SLA_HOURS = 48

_NOT_ASSIGNED_IN_TIME = "(assigned_at IS NULL OR assigned_at > deadline)"


def get_alerts_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the table of active alerts written by `watch_assignments`."""
    return KeyedTable(spark, f"{output_dir}/unassigned_visits", ["id_prospect"])


def watch_assignments(raw_events: DataFrame, output_dir: str) -> DataStreamWriter:
    """Raise an alert for each prospect not assigned within 48 hours of its first booking (UTC).

    Unassigned visits stay in a pending table until the maximum event time across all feeds passes
    their deadline. A late-arriving assignment that met the deadline retracts the alert. The stored
    history holds only the maximum event time, first bookings and assignments.
    """
    spark = raw_events.sparkSession
    history = AppendTable(spark, f"{output_dir}/visit_times", _aggregate_visit_times)
    pending = KeyedTable(spark, f"{output_dir}/waiting_visits", ["id_prospect"])
    alerts = get_alerts_table(spark, output_dir)

    def update_alerts(batch_df: DataFrame, batch: MicroBatch) -> None:
        new_events = materialize(batch_df)
        previous_max_time = history.version().notes.get(
            "clock", datetime.min.isoformat()
        )
        batch_max_time = (
            new_events.agg(F.max("event_datetime")).first()[0] or datetime.min
        )
        max_event_time = max(datetime.fromisoformat(previous_max_time), batch_max_time)
        new_visit_times = history.append(
            _aggregate_visit_times(new_events),
            batch,
            notes={"clock": max_event_time.isoformat()},
        )

        affected_ids = new_visit_times.select("id_prospect").distinct()
        visits = compute_visit_deadlines(
            prefilter_by_keys(history.read(), affected_ids)
        ).join(affected_ids, "id_prospect")
        if pending.exists():
            visits = visits.unionByName(
                pending.read().join(affected_ids, "id_prospect", "anti")
            )
        visits = materialize(
            visits.withColumn(
                "due", col("deadline") < timestamp_ntz_literal(max_event_time)
            )
        )

        within_sla = expr(f"NOT (due AND {_NOT_ASSIGNED_IN_TIME})")
        alerts.merge(
            visits.withColumn(TOMBSTONE_COLUMN, within_sla).drop("due"),
            batch,
            check_keys=False,
        )
        pending.replace(
            visits.filter(f"NOT due AND {_NOT_ASSIGNED_IN_TIME}").drop("due")
        )

    event_times = parse_events(raw_events).select(
        "id_prospect", "feed", "event_datetime"
    )
    return for_each_batch(
        event_times.filter(HAS_PROSPECT_AND_TIME), output_dir, update_alerts
    )


def _aggregate_visit_times(events: DataFrame) -> DataFrame:
    """Return each prospect's first booking time and distinct assignment times."""
    return (
        events.filter("feed IN ('booked', 'assigned')")
        .groupBy(
            "id_prospect", "feed", expr("if(feed = 'assigned', event_datetime, NULL)")
        )
        .agg(F.min("event_datetime").alias("event_datetime"))
        .select("id_prospect", "feed", "event_datetime")
    )


def compute_visit_deadlines(events: DataFrame) -> DataFrame:
    """Return each booked prospect's first booking, deadline and first assignment since booking."""
    bookings = (
        events.filter("feed = 'booked'")
        .groupBy("id_prospect")
        .agg(F.min("event_datetime").alias("booked_at"))
        .withColumn("deadline", col("booked_at") + interval(hours=ASSIGNMENT_SLA_HOURS))
    )
    first_assignment = expr(
        "min(event_datetime) FILTER (WHERE feed = 'assigned' AND event_datetime >= booked_at)"
    )
    return (
        join_skewed(events, bookings, ["id_prospect"])
        .groupBy("id_prospect", "booked_at", "deadline")
        .agg(first_assignment.alias("assigned_at"))
    )


def stream_unassigned_visits(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replay the events through `watch_assignments`, and return the active alerts."""
    output_dir = replay(spark, source_dir, ["opportunity_events"], watch_assignments)
    return get_alerts_table(spark, output_dir).read()
