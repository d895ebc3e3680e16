"""Boundary-case tests for history, report and audit queries, with hand-computed expected rows."""

from datetime import date

import pytest

from funnelhouse.catalog import QUERIES
from tests.builders import (
    CAMPAIGN_LISTS,
    acd,
    make_inbound_call,
    make_event,
    make_origin,
    prospect,
)
from tests.comparison import assert_same_rows, collect_tuples

TWO_ACD_SOURCES = {
    "acd_master": [acd(1, "tv"), acd(2, "radio")],
    "campaign_lists": CAMPAIGN_LISTS,
}


@pytest.fixture
def expect(spark, sources):
    """Return a query assertion helper. Dates and times compare as ISO strings, minus 00:00:00."""

    def format_date(value):
        return (
            str(value).removesuffix(" 00:00:00") if isinstance(value, date) else value
        )

    def assert_query_result(query_name, expected, columns="*", where="true", **tables):
        result_df = (
            QUERIES[query_name](spark, sources(**tables))
            .filter(where)
            .select(*columns.split())
        )
        assert_same_rows(
            [tuple(map(format_date, row)) for row in collect_tuples(result_df)],
            expected,
        )

    return assert_query_result


def make_installed_events(*prospect_ids, day=None):
    return [
        make_event("installed", prospect_id, None, installation_date=day)
        for prospect_id in prospect_ids
    ]


def test_cost_center_history_merges_consecutive_duplicates_and_breaks_ties_by_event_id(
    expect,
):
    events = [
        make_event("created", 1, "2024-01-01", center="101"),
        make_event("updated", 1, "2024-01-02", center="101"),
        make_event("updated", 1, "2024-01-03", center="loses the tie"),
        make_event("assigned", 1, "2024-01-03", center="89"),
        make_event("installed", 1, "2024-01-04", center="other feed"),
        make_event("updated", 1, None, center="undated"),
        make_event("updated", None, "2024-01-05", center="no prospect"),
    ]
    periods = [
        (1, 1, "101", "2024-01-01", "2024-01-03"),
        (1, 2, "89", "2024-01-03", None),
    ]
    expect("cost_center_history", periods, opportunity_events=events)


def test_status_never_regresses_and_month_end_boundary_is_exclusive(expect):
    events = [
        make_event("created", 1, "2024-01-31"),
        make_event("updated", 1, "2024-03-01"),
        make_event("assigned", 1, "2024-03-01"),
        make_event("booked", 1, "2024-03-02"),
        make_event("installed", 1, None),
    ]
    history = [
        (1, "CREATED", "2024-01-31", "2024-03-01"),
        (1, "ASSIGNED", "2024-03-01", None),
    ]
    expect("status_history", history, opportunity_events=events)
    backlog = [
        ("2024-01-01", "CREATED", 1, 1, 0),
        ("2024-02-01", "CREATED", 1, 0, 0),
        ("2024-03-01", "CREATED", 0, 0, 1),
        ("2024-03-01", "ASSIGNED", 1, 1, 0),
    ]
    expect(
        "month_end_backlog",
        backlog,
        where="prospects + exited > 0",
        opportunity_events=events,
    )


def test_status_at_contact_uses_events_as_of_local_call_time(expect):
    before_event = "2024-07-01 11:59:59"
    at_event = "2024-07-01 12:00:00"
    calls = [
        make_inbound_call(5, time, 1, idprospecto=1)
        for time in (before_event, at_event, at_event, None)
    ]
    expect(
        "status_at_contact",
        [
            ("I", 1, before_event, 1, None, None),
            ("I", 1, at_event, 2, "CREATED", "101"),
        ],
        opportunity_events=[make_event("created", 1, "2024-07-01 10:00", center="101")],
        inbound_calls=[*calls, make_inbound_call(5, at_event, 1, idprospecto=0)],
    )


def test_channel_funnel_includes_unattributed_and_undated_prospects(expect):
    expect(
        "channel_funnel",
        [
            ("2024-06-01", "TV", "TV", 2, 0, 0, 0, 1, 0.5),
            (None, None, None, 1, 1, 0, 0, 0, 0.0),
        ],
        opportunity_events=[
            *(prospect(1, 7), prospect(2, 7), prospect(3, 7, None)),
            *(make_event("booked", 3, None), *make_installed_events(1, 1)),
        ],
        inbound_calls=[make_inbound_call(7, "2024-05-01", 1)],
        **TWO_ACD_SOURCES,
    )


def test_campaign_performance_compares_against_previous_calendar_quarter(expect):
    created_dates = {
        1: "2024-03-31",
        2: "2024-04-01",
        3: "2024-10-01",
        4: "2024-12-31",
        5: None,
    }
    expect(
        "campaign_performance",
        [
            ("2024-01-01", "No Identificado", 1, 1, 1.0, 1.0, 1),
            ("2024-04-01", "No Identificado", 1, 0, 0.0, None, -1),
            ("2024-10-01", "No Identificado", 1, 1, 1.0, 0.5, 1),
            ("2024-10-01", "Winter", 1, 1, 1.0, 0.5, 1),
        ],
        opportunity_events=[prospect(n, time=created_dates[n]) for n in created_dates]
        + make_installed_events(1, 3, 4),
        prospect_campaigns=[(4, "Winter")],
    )


def test_visit_totals_count_distinct_people_at_each_grouping_level(expect):
    events = [
        prospect(n, center=str(100 + n), unique_intender_id="person") for n in (1, 2)
    ]
    expect(
        "snapshot_visit_totals",
        [
            ("center", None, "101", 1, 1, 1),
            ("center", None, "102", 1, 0, 1),
            ("month", "2024-06-01", None, 2, 1, 1),
            ("total", None, None, 2, 1, 1),
        ],
        where="level <> 'month_center'",
        opportunity_events=[*events, *make_installed_events(1)],
        **TWO_ACD_SOURCES,
    )


def test_cohort_week_two_starts_seven_days_after_creation(expect):
    install_dates = {
        1: "2024-05-01",
        2: "2024-06-07 23:00",
        3: "2024-06-08 01:00",
        4: None,
    }
    events = [
        e
        for n, day in install_dates.items()
        for e in (prospect(n), *make_installed_events(n, day=day))
    ]
    curve = [
        ("2024-06-01", 1, 4, 2, 0.5),
        *(("2024-06-01", w, 4, 3, 0.75) for w in range(2, 27)),
    ]
    expect("cohort_install_curve", curve, opportunity_events=events)


def test_duration_percentiles_interpolate_and_transitions_break_ties_by_event_id(
    expect,
):
    booked_times = {1: "2024-01-02 00:00", 2: "2024-01-02 10:00", 3: "2024-01-01 00:00"}
    events = [make_event("created", n, "2024-01-02") for n in booked_times]
    events += [make_event("booked", n, time) for n, time in booked_times.items()] * 2
    durations = [("created", "booked", "2024-01-01", 2, 5.0, 5.0, 9.0)]
    expect("stage_durations", durations, opportunity_events=events)
    transitions = [
        ("created", "booked", 2, 2, 1.0, 18_000.0),
        ("booked", "created", 1, 1, 1.0, 86_400.0),
    ]
    expect("stage_transitions", transitions, opportunity_events=events)


def test_booker_leaderboard_breaks_ties_by_fewest_visits(expect):
    visits = {1: ("ana", 2024), 2: (" Ana ", 2024), 3: ("bo", 2024)}
    visits |= {4: ("cy", 1980), 5: (" ", 2024)}
    events = [
        make_event(
            "booked",
            n,
            None,
            booker_user=user,
            visit_appointment_date=f"{year}-06-30 22:00",
        )
        for n, (user, year) in visits.items()
    ]
    expect(
        "booker_leaderboard",
        [("2024-07-01", 1, "BO", 1, 1, 1.0), ("2024-07-01", 2, "ANA", 2, 1, 0.5)],
        opportunity_events=[
            *map(prospect, visits),
            *events,
            *make_installed_events(1, 3),
        ],
    )


def test_touches_and_conversions_use_inclusive_100_day_lookback(expect):
    calls = [
        make_inbound_call(7, "2024-02-22 11:59:59", 2),
        make_inbound_call(7, "2024-02-22 12:00:00", 1),
        make_inbound_call(7, "2024-06-01 12:00:00", 2, idprospecto=1),
        make_inbound_call(7, "2024-06-01 12:00:01", 1),
    ]
    tables = {
        "opportunity_events": [prospect(1, 7), *make_installed_events(1)],
        "inbound_calls": calls,
    }
    credits = [("TV", 1, 1, 0, 0.5), ("RADIO", 1, 0, 1, 0.5)]
    expect("multi_touch_attribution", credits, **tables, **TWO_ACD_SOURCES)
    conversions = [
        ("2024-02-01", "RADIO", 1, 1, 0, 0.0),
        ("2024-02-01", "TV", 1, 1, 1, 1.0),
        ("2024-06-01", "RADIO", 1, 1, 1, 1.0),
        ("2024-06-01", "TV", 1, 1, 0, 0.0),
    ]
    expect("lead_conversion_by_channel", conversions, **tables, **TWO_ACD_SOURCES)


def test_30_day_threshold_is_inclusive_for_duplicates_and_exclusive_for_stalled(expect):
    created_times = {
        2: "2024-11-02",
        1: "2024-11-02",
        3: "2024-12-02",
        4: "2025-01-01 00:00:01",
        5: None,
    }
    events = [
        prospect(n, time=time, unique_intender_id="p")
        for n, time in created_times.items()
    ]
    events.append(make_event("closed", 2, "2024-11-03", change_reason="Duplicado"))
    duplicates = [
        (2, "p", 1, "CREATED", 0.0, True),
        (3, "p", 2, "CLOSED", 720.0, False),
    ]
    expect("duplicate_prospects", duplicates, opportunity_events=events)
    stalled = [(1, 60), (5, None)]
    expect(
        "stalled_prospects", stalled, "id_prospect idle_days", opportunity_events=events
    )


def test_closing_reason_ranking_strips_notes(expect):
    reasons = [
        " precio : alto",
        "Precio",
        "Zona",
        "Obra",
        ": nothing stated",
        "won all the same",
    ]
    events = [prospect(n, center=None) for n in range(6)]
    events += [
        make_event("closed", n, None, change_reason=reason)
        for n, reason in enumerate(reasons)
    ]
    expect(
        "closing_reason_ranking",
        [
            (None, 1, "PRECIO", 2, 0.5),
            (None, 2, "OBRA", 1, 0.25),
            (None, 3, "ZONA", 1, 0.25),
        ],
        opportunity_events=[*events, *make_installed_events(5)],
    )


def test_staff_rollup_counts_members_once_with_cycles_and_multiple_managers(expect):
    owners = {1: " cy", 2: "CY", 3: "bo", 4: "unlisted"}
    expect(
        "staff_install_rollup",
        [("ANA", 3, 1, 0, 3, 1), ("BO", 3, 1, 1, 3, 1), ("CY", 1, 0, 2, 2, 1)],
        staff_users=[
            ("ana", "ana"),
            ("ana", "bo"),
            ("bo", "ANA"),
            ("cy", "bo"),
            ("cy", "ana"),
        ],
        opportunity_events=[prospect(n, owner=owners[n]) for n in owners]
        + make_installed_events(1),
    )


def test_referral_chain_ending_in_cycle_has_no_root(expect):
    edges = [
        ("3", "2"),
        ("3", "9"),
        ("2", "1.0"),
        ("1", "1"),
        ("4", "5"),
        ("5", "6"),
        ("6", "5"),
    ]
    rooted_rows = [(1, None, 1, 0), (2, 1, 1, 1), (3, 2, 1, 2), (9, None, 9, 0)]
    cyclic_rows = [(4, 5, None, None), (5, 6, None, None), (6, 5, None, None)]
    expected = [
        *((*row, False) for row in rooted_rows),
        *((*row, True) for row in cyclic_rows),
    ]
    expect("referral_chain_roots", expected, contact_profiles=edges)


def test_master_validity_periods_include_start_and_end_dates(expect):
    periods = [
        ("01-01", "01-10"),
        ("01-10 18:00", "01-20"),
        ("01-21", "01-25"),
        ("01-27", "01-31"),
    ]
    times = ["2024-01-10 09:00", "2024-01-25 23:59", "2024-01-26", None]
    tables = {
        "acd_master": [
            acd(1, "tv", f"2024-{start}", f"2024-{end}") for start, end in periods
        ],
        "origin_master": [make_origin("web", "search")] * 2,
        "inbound_calls": [make_inbound_call(7, t, 1) for t in times]
        + [make_inbound_call(7, times[0], 0), make_inbound_call(7, None, 5)],
        "opportunity_events": [prospect(1, time=times[0]), prospect(2, time=times[1])],
        "prospect_campaigns": [(1, "Spring"), (2, None), (2, None)],
    }
    problems = [
        ("acd", "1", "2024-01-10", "2024-01-10", "overlap", 1),
        ("acd", "1", "2024-01-26", "2024-01-26", "gap", 1),
    ]
    expect("master_validity_audit", problems, **tables)
    outcomes = ("ambiguous", "matched", "not_valid", "no_code")
    dated_rows = [("I", "2024-01-01", outcome, 1, 0.25) for outcome in outcomes]
    undated_rows = [
        ("I", None, outcome, 1, 0.5) for outcome in ("no_time", "unknown_code")
    ]
    expect("lead_lookup_coverage", dated_rows + undated_rows, **tables)
    expect(
        "merge_key_conflicts",
        [(1, "acd_overlap", 2), (2, "listed_campaign", 2)],
        **tables,
    )


def test_orphan_events_report_only_first_failed_check(expect):
    events = [
        *(make_event("created", 1, day) for day in ("2024-01-02", "2024-01-09")),
        make_event("booked", 1, "2024-01-02"),
        make_event("booked", 1, None),
        make_event("closed", None, "2024-01-01"),
        make_event("updated", 2, "2024-01-01"),
        make_event("assigned", 1, "2024-01-01", opportunity_number=None),
        make_event("installed", 1, "2024-01-01"),
    ]
    problems = [("closed", "no_id"), ("updated", "unknown_prospect")]
    problems += [("assigned", "other_opportunity"), ("installed", "before_creation")]
    expect("orphan_events", problems, "feed problem", opportunity_events=events * 2)


def test_attribution_gaps_report_first_matching_reason_per_prospect(expect):
    events = [prospect(1, 7, acd_description="none"), prospect(2, 0), prospect(4, 9)]
    events += [
        prospect(3, 7, acd_description="restd 2"),
        prospect(5, 8),
        prospect(6, 7),
    ]
    reasons = (
        "no_marketing_acd no_contact_code acd_not_matched no_usable_lead leads_too_old"
    )
    expect(
        "attribution_gaps",
        list(enumerate(reasons.split(), start=1)),
        "id_prospect reason",
        opportunity_events=events,
        inbound_calls=[
            make_inbound_call(7, "2024-02-22 12:00", 1),
            make_inbound_call(8, "2024-02-22", 1),
            make_inbound_call(9, None, 1),
        ],
        acd_master=[acd(1, "tv"), acd(2, "radio", desacd="66188")],
        campaign_lists=CAMPAIGN_LISTS,
    )


def test_phone_fallback_applies_only_to_unattributed_prospects_with_inclusive_window(
    expect, tiny_slices
):
    def make_shared_phone_calls(contact_code, *call_specs):
        phone = f"99900000{contact_code}"
        contact_call = make_inbound_call(contact_code, None, None, tfncontacto1=phone)
        return [
            contact_call,
            *(
                make_inbound_call(0, time, acd_code, **{phone_col: phone})
                for time, acd_code, phone_col in call_specs
            ),
        ]

    caller_id_col = "tfnpantalla"
    second_phone_col = "tfncontacto2"
    expect(
        "lead_attribution_with_phones",
        [(1, "TV", "CRITERIA 1"), *((n, "TV", "CRITERIA 3") for n in (2, 3))],
        "id_prospect channel_cdm criteria",
        opportunity_events=[prospect(n, n) for n in (1, 2, 3, 4)],
        inbound_calls=[
            make_inbound_call(1, "2024-05-02", 1),
            *make_shared_phone_calls(1, ("2024-05-01", 2, caller_id_col)),
            *make_shared_phone_calls(
                2,
                ("2024-02-22 11:59:59", 2, caller_id_col),
                ("2024-02-22 12:00", 1, caller_id_col),
            ),
            *make_shared_phone_calls(
                3,
                ("2024-05-01", 2, second_phone_col),
                ("2024-06-01 12:00", 1, caller_id_col),
            ),
            *make_shared_phone_calls(4, ("2024-06-01 12:00:01", 1, caller_id_col)),
        ],
        **TWO_ACD_SOURCES,
    )


def test_given_phone_matches_without_contact_code_within_inclusive_window(expect):
    given_phones = [
        (1, "+999 000001"),
        (1, "999000001"),
        (2, "999000002"),
        (3, "999000003"),
        (4, "999"),
    ]
    expect(
        "lead_match_by_given_phone",
        [(1, "999000001", "TV", "CRITERIA 3"), (2, "999000002", "TV", "CRITERIA 4")],
        "id_prospect phone channel_cdm criteria",
        opportunity_events=[prospect(n) for n in (1, 2, 3, 4)],
        prospect_phones=[
            *given_phones,
            (None, "999000001"),
            (4, None),
            (4, "000000000"),
        ],
        inbound_calls=[
            make_inbound_call(7, "2024-02-22 11:59:59", 2, tfnpantalla="999000001"),
            make_inbound_call(7, "2024-02-22 12:00", 1, tfnpantalla="999-000001"),
            make_inbound_call(
                0,
                "2024-06-01 12:00",
                1,
                tfncontacto1="999000002",
                tfncontacto2="999000002",
            ),
            make_inbound_call(8, "2024-06-01 12:00:01", 1, tfnpantalla="999000003"),
            make_inbound_call(
                9, "2024-05-01", 1, tfnpantalla="999", tfncontacto1="000000000"
            ),
        ],
        **TWO_ACD_SOURCES,
    )


def test_given_phone_shared_by_more_than_ten_prospects_or_contact_codes_is_excluded(
    expect,
):
    family_phone, dealer_phone, office_phone, switchboard_phone = (
        f"99900000{n}" for n in range(4)
    )
    prospects_by_phone = {
        family_phone: range(1, 11),
        dealer_phone: range(11, 22),
        office_phone: [22],
        switchboard_phone: [23],
    }
    codes_by_phone = {
        family_phone: [1],
        dealer_phone: [1],
        office_phone: range(1, 11),
        switchboard_phone: range(1, 12),
    }
    expect(
        "lead_match_by_given_phone",
        [
            (n, phone)
            for phone in (family_phone, office_phone)
            for n in prospects_by_phone[phone]
        ],
        "id_prospect phone",
        opportunity_events=[prospect(n) for n in range(1, 24)],
        prospect_phones=[
            (n, phone)
            for phone in prospects_by_phone
            for n in prospects_by_phone[phone]
        ]
        * 2,
        inbound_calls=[
            make_inbound_call(
                contact_code,
                "2024-05-01" if contact_code == 1 else "2023-05-01",
                1,
                tfnpantalla=phone,
            )
            for phone in codes_by_phone
            for contact_code in codes_by_phone[phone]
        ],
        **TWO_ACD_SOURCES,
    )


def test_lookback_coverage_lower_bound_is_exclusive(expect):
    base_events = [
        make_event("created", 1, "2024-08-31"),
        make_event("created", 2, "2024-07-01"),
    ]
    late_event = make_event("booked", 2, "2024-08-01", loaded="20241001000000")
    lookbacks = (0, 1, 7, 30, 90, 365)
    late_event_coverage = [
        (days, 1, int(days > 30), float(days > 30)) for days in lookbacks
    ]
    expect(
        "lookback_coverage",
        late_event_coverage,
        opportunity_events=[*base_events, late_event],
    )
    no_change_coverage = [(days, 0, 0, None) for days in lookbacks]
    expect("lookback_coverage", no_change_coverage, opportunity_events=base_events)


def test_stream_counts_deduplicated_events_by_event_time_hour(expect):
    load_times = {
        1: "20231231105959",
        2: "20231231110000",
        3: "20241201000000",
        None: None,
    }
    events = [
        make_event("booked", n, "2023-12-30 10:59:59", loaded=loaded_at)
        for n, loaded_at in load_times.items()
    ]
    events += [
        events[0],
        make_event("booked", 1, None),
        make_event("booked", 1, "2024-01-01 00:00"),
    ]
    hourly_counts = [
        ("booked", "2023-12-30 10:00:00", 4, 2, 1),
        ("booked", "2024-01-01", 1, 0, 0),
    ]
    expect("stream_hourly_stage_counts", hourly_counts, opportunity_events=events)


def test_stream_enriches_calls_as_of_call_date(expect):
    late_call = make_inbound_call(1, "2024-01-31 23:59", 1, proctime="20241231000000")
    expect(
        "stream_lead_enrichment",
        [(1, "TV"), (1, "TV"), (2, "RADIO"), (3, None)],
        "id_easy_code channel_cdm",
        inbound_calls=[
            *(
                late_call,
                late_call,
                make_inbound_call(2, "2024-02-01", 1, proctime="20240202000000"),
            ),
            *(
                make_inbound_call(3, None, 1),
                make_inbound_call(4, "2024-02-01", 1, bi_campana="unlisted"),
            ),
        ],
        acd_master=[
            acd(1, "tv", end="2024-01-31"),
            acd(1, "radio", start="2024-02-01 18:00"),
        ],
        campaign_lists=CAMPAIGN_LISTS,
    )
