"""Tests that streaming jobs handle late-arriving rows and recover from mid-batch failures."""

from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from funnelhouse.session import STATE_STORE_DEFAULTS
from funnelhouse.sources.readers import stream_source
from funnelhouse.sources.schemas import SOURCE_SCHEMAS
from funnelhouse.sources.tables import AppendTable
from funnelhouse.streaming import alerts, landing, leads, prospects, sessions
from tests.builders import (
    CAMPAIGN_LISTS,
    acd,
    parse_timestamp,
    make_inbound_call,
    make_contact_profile,
    deliver,
    make_event,
    fail_after_commit,
    fail_before_commit,
)
from tests.comparison import collect_tuples


@pytest.fixture
def output_dir(tmp_path):
    return f"{tmp_path}/output"


@pytest.fixture
def advance(spark, tmp_path, output_dir):
    """Return a helper that writes rows to streaming sources and runs a job on all available data.

    If the `failure` context manager is given, the first run must fail inside it, and the job
    is then restarted.
    """

    def run(job, failure=None, **rows_by_source):
        def process_available():
            streams = (
                stream_source(spark, str(tmp_path), name) for name in rows_by_source
            )
            job(*streams, output_dir).trigger(
                availableNow=True
            ).start().awaitTermination()

        for name, rows in rows_by_source.items():
            deliver(tmp_path, name, rows)
        if failure:
            with failure, pytest.raises(StreamingQueryException):
                process_available()
        process_available()

    return run


def test_events_land_exactly_once_after_failure_between_table_commits(
    spark, advance, output_dir
):
    valid_event = make_event("closed", None, None)
    invalid_event = make_event("booked", "N/D", None)
    failure = fail_before_commit(landing.QUARANTINE, OSError())
    advance(
        landing.land_events,
        failure,
        opportunity_events=[valid_event, invalid_event, valid_event],
    )
    advance(landing.land_events, opportunity_events=[valid_event, invalid_event])

    accepted_df = landing.get_landed_table(spark, output_dir, landing.ACCEPTED).read()
    quarantine_df = landing.get_landed_table(
        spark, output_dir, landing.QUARANTINE
    ).read()
    assert collect_tuples(accepted_df.select("event_id")) == [
        (valid_event["event_id"],)
    ]
    assert collect_tuples(quarantine_df.select("raw.number_integration_id")) == [
        ("N/D",)
    ]


def test_late_contact_merges_two_sessions_and_is_counted_once(
    spark, advance, output_dir
):
    def make_contacts(*times_of_day):
        return [
            {"perfildirectorio": 5, "fentradacampana": f"2024-01-01 {t}"}
            for t in times_of_day
        ]

    table = sessions.sessions_table(spark, output_dir)
    advance(
        sessions.track_sessions,
        dialer_contacts=make_contacts("10:00", "11:00", "11:30:01"),
    )
    assert table.read().count() == 3

    failure = fail_after_commit("contact_sessions", OSError())
    advance(
        sessions.track_sessions,
        failure,
        dialer_contacts=make_contacts("10:30", "10:30"),
    )
    assert sorted(collect_tuples(table.read().select("start", "end", "contacts"))) == [
        (parse_timestamp("2024-01-01 10:00"), parse_timestamp("2024-01-01 11:00"), 4),
        (
            parse_timestamp("2024-01-01 11:30:01"),
            parse_timestamp("2024-01-01 11:30:01"),
            1,
        ),
    ]


def test_alert_fires_as_event_time_advances_and_is_retracted_by_late_event(
    spark, advance, output_dir
):
    steps = [
        (
            [
                make_event("booked", 1, "2024-01-01"),
                make_event("updated", 2, "2024-01-03"),
            ],
            None,
            0,
        ),
        (
            [make_event("updated", 2, "2024-01-04")],
            fail_before_commit("waiting", OSError()),
            1,
        ),
        ([make_event("assigned", 1, "2024-01-03")], None, 0),
    ]
    for events, failure, expected_alert_count in steps:
        advance(alerts.watch_assignments, failure, opportunity_events=events)
        assert (
            alerts.get_alerts_table(spark, output_dir).read().count()
            == expected_alert_count
        )


def test_out_of_order_update_changes_only_prior_cost_center(spark, advance, output_dir):
    latest_update = make_event("updated", 1, "2024-03-01", center="300")
    batches = {
        "100": [make_event("updated", 1, "2024-01-01", center="100"), latest_update],
        "200": [make_event("updated", 1, "2024-02-01", center="200"), latest_update],
    }
    table = prospects.get_prospect_table(spark, output_dir, prospects.UPDATES_TABLE)
    for expected_prior, events in batches.items():
        advance(prospects.track_cost_center, opportunity_events=events)
        cost_centers_df = table.read().selectExpr(
            "updated.cost_center", "prior.cost_center AS prior"
        )
        assert collect_tuples(cost_centers_df) == [("300", expected_prior)]


def test_calls_and_prospects_match_once_regardless_of_arrival_order(
    spark, advance, output_dir
):
    def make_created_event(prospect_id):
        return make_event(
            "created",
            prospect_id,
            "2024-06-01",
            integrations=make_contact_profile(prospect_id),
        )

    def make_call(contact_code):
        return make_inbound_call(contact_code, "2024-05-01", None)

    advance(
        leads.match_calls,
        opportunity_events=[make_created_event(1)],
        inbound_calls=[make_call(2)],
    )
    advance(
        leads.match_calls,
        fail_before_commit(leads.MATCHES_TABLE, OSError()),
        opportunity_events=[make_created_event(2), make_created_event(3)],
        inbound_calls=[make_call(1), make_call(2), make_call(3)],
    )
    matches_df = AppendTable(spark, f"{output_dir}/{leads.MATCHES_TABLE}").read()
    assert sorted(collect_tuples(matches_df.select("id_prospect"))) == [
        (1,),
        (2,),
        (3,),
    ]


def test_fact_includes_events_received_before_created_event(
    spark, advance, output_dir, sources
):
    job = partial(prospects.maintain_fact, source_dir=sources())
    closed_event = make_event("closed", None, "2020-01-01", opportunity_number="OP-1")
    advance(job, opportunity_events=[make_event("booked", 1, None), closed_event])
    failure = fail_before_commit("visit_criteria_fact", OSError())
    advance(job, failure, opportunity_events=[make_event("created", 1, "2024-01-01")])

    fact_df = prospects.get_prospect_table(
        spark, output_dir, "visit_criteria_fact"
    ).read()
    assert collect_tuples(fact_df.select("prospect_status", "dh_closing")) == [
        ("BOOKED", parse_timestamp("2020-01-01"))
    ]


def test_fact_includes_lead_received_after_query_start(spark, tmp_path, output_dir):
    routing = {"acd_description": "RESTD 1", "integrations": make_contact_profile(7)}
    initial_rows = {
        "opportunity_events": [make_event("created", 1, "2024-06-01", **routing)]
    }
    initial_rows |= {"acd_master": [acd(1, "tv")], "campaign_lists": CAMPAIGN_LISTS}
    for name in SOURCE_SCHEMAS:
        deliver(tmp_path, name, initial_rows.get(name, []))
    events_df = stream_source(spark, str(tmp_path), "opportunity_events")
    fact_table = prospects.get_prospect_table(spark, output_dir, "visit_criteria_fact")

    query = prospects.maintain_fact(events_df, output_dir, str(tmp_path)).start()
    try:
        query.processAllAvailable()
        assert collect_tuples(fact_table.read().select("channel_cdm")) == [(None,)]
        deliver(tmp_path, "inbound_calls", [make_inbound_call(7, "2024-05-01", 1)])
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_tuples(fact_table.read().select("channel_cdm")) == [("TV",)]


def test_unconfigured_session_defaults_to_rocksdb_state_store(
    spark, tmp_path, output_dir
):
    session = spark.newSession()
    for name in STATE_STORE_DEFAULTS:
        session.conf.unset(name)
    deliver(tmp_path, "opportunity_events", [])
    landing.land_events(
        stream_source(session, str(tmp_path), "opportunity_events"), output_dir
    )
    assert "RocksDB" in session.conf.get("spark.sql.streaming.stateStore.providerClass")
