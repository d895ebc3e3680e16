"""Tests for the business rules, using handwritten inputs and explicit expected rows."""

from decimal import Decimal

from funnelhouse.models import phones, queries
from funnelhouse.quality.exclusions import snapshot_exclusions
from funnelhouse.quality.master_audits import master_fix_restatement
from funnelhouse.reports.losses import LOSS_THEMES, closing_reason_grouping
from funnelhouse.reports.sales import snapshot_visit_totals
from funnelhouse.sources.readers import source_path
from tests.builders import (
    CAMPAIGN_LISTS,
    acd,
    parse_timestamp,
    make_inbound_call,
    make_event,
    make_origin,
    prospect,
)
from tests.comparison import collect_by_key, collect_tuples


def test_closures_join_on_opportunity_number(spark, sources):
    events = [
        *(
            make_event("created", n, "2024-01-01", opportunity_number="OP-1")
            for n in (1, 2)
        ),
        make_event(
            "closed",
            None,
            "2024-02-01",
            opportunity_number="OP-1",
            change_reason="unnamed",
        ),
        make_event("created", 3, "2024-01-01"),
        make_event(
            "closed",
            3,
            "2024-03-01",
            opportunity_number="never created",
            change_reason="stray",
        ),
        make_event("created", 4, "2024-01-01"),
        make_event("closed", 4, "2024-02-01", change_reason="dated"),
        make_event("closed", 4, None, change_reason="undated"),
    ]
    result = queries.lifecycle_status(spark, sources(opportunity_events=events))
    columns = ("prospect_status", "closing_reason", "dh_last_modification")
    assert collect_by_key(result, "id_prospect", *columns) == {
        1: ("CREATED", "unnamed", parse_timestamp("2024-02-01 01:00")),
        2: ("CREATED", "unnamed", parse_timestamp("2024-02-01 01:00")),
        3: ("CREATED", None, parse_timestamp("2024-01-01 01:00")),
        4: ("CLOSED", "undated", parse_timestamp("2024-02-01 01:00")),
    }


def test_placeholder_cost_centers_fall_back_to_last_valid_value(spark, sources):
    initial_centers = {1: "89", 2: "892", 3: "892", 4: "892", 5: None, 6: "89"}
    events = [
        make_event("created", n, "2024-01-01", center)
        for n, center in initial_centers.items()
    ]
    for prospect_id in range(1, 6):
        history = enumerate(["100", "200", "89", "300"], start=2)
        events += [
            make_event("updated", prospect_id, f"2024-01-0{day}", center)
            for day, center in history
        ]
    events.append(make_event("offer_sent", 3, "2024-01-02", owner="tlvanu"))
    merge_fields = {"opportunity_number": "OP-4", "change_reason": "Merged Due to Opp"}
    events.append(make_event("closed", "N/D", None, **merge_fields))
    result = queries.prospect_cost_center(spark, sources(opportunity_events=events * 2))
    expected = {1: "200", 2: "892", 3: "200", 4: "200", 5: "300", 6: "89"}
    assert collect_by_key(result, "id_prospect", "cost_center") == expected


def test_acd_and_origin_precedence_depends_on_lead_source(spark, sources):
    day = "2024-01-01"
    dialer_contact = {
        "fentradacampana": day,
        "desorigen": " web",
        "campania": "Spring",
        "idnumacd": 1,
    }
    source_dir = sources(
        acd_master=[
            acd(1, "tv", start="2024-01-01 18:00", end=day),
            acd(2, "mail", canal="SEGUN ORIGEN"),
            acd(3, "never valid", end=None),
            acd(4, "radio", tlf="900"),
        ],
        origin_master=[make_origin("web", "search")],
        campaign_lists=CAMPAIGN_LISTS,
        inbound_calls=[
            make_inbound_call(10 + n, day, n, origeninternet="WEB")
            for n in (0, 1, 2, 3)
        ],
        outbound_calls=[
            (20, "Spring", day, "WEB", "restd 3"),
            (21, "Spring", day, "WEB", "restd 1"),
        ],
        dialer_contacts=[
            {**dialer_contact, "perfildirectorio": 30, "idnumacd": 3},
            {**dialer_contact, "perfildirectorio": 31, "tr_num_900": "900"},
            {
                **dialer_contact,
                "perfildirectorio": 32,
                "tr_num_900": "900",
                "campania": "SP_RcvAbandoned",
            },
        ],
        web_forms=[(Decimal(40 * 10**13), "unlisted", day, " web ")],
    )
    leads_df = queries.eligible_leads(spark, source_dir)
    assert collect_by_key(leads_df, "id_easy_code", "source_cdm", "channel_cdm") == {
        **dict.fromkeys([10, 20, 30, 40], ("SEARCH", "SEARCH")),
        **dict.fromkeys([11, 21, 31], ("TV", "TV")),
        12: ("MAIL", "SEARCH"),
        32: ("RADIO", "RADIO"),
    }


def test_attribution_prefers_earliest_lead_on_or_after_100_day_cutoff(spark, sources):
    at_cutoff = "2024-02-22 12:00"
    before_cutoff = "2024-02-22 11:59:59"
    far_future = "2029-01-01"
    source_dir = sources(
        opportunity_events=[
            *(prospect(prospect_id, code=prospect_id) for prospect_id in (1, 2, 3)),
            prospect(4, code=1, acd_description="unknown line"),
        ],
        inbound_calls=[
            *(
                make_inbound_call(1, call_time, 1)
                for call_time in (before_cutoff, at_cutoff, far_future)
            ),
            make_inbound_call(2, far_future, 1),
            make_inbound_call(9, before_cutoff, 1, idprospecto=2),
            make_inbound_call(3, before_cutoff, 1, idprospecto=3),
        ],
        acd_master=[acd(1, "tv")],
        campaign_lists=CAMPAIGN_LISTS,
    )
    result = queries.lead_attribution(spark, source_dir)
    assert collect_by_key(result, "id_prospect", "criteria", "dh_campaign_entry") == {
        1: ("CRITERIA 1", parse_timestamp(at_cutoff)),
        2: ("CRITERIA 1", parse_timestamp(far_future)),
        3: ("CRITERIA 2", parse_timestamp(before_cutoff)),
    }


def test_leads_match_on_household_phone_but_not_switchboard(spark, sources):
    home_phone = "999 000 001"
    switchboard_phone = "999000002"
    day = "2024-05-01"
    source_dir = sources(
        opportunity_events=[prospect(1, code=1)],
        inbound_calls=[
            make_inbound_call(
                1, day, 1, tfncontacto1=home_phone, tfncontacto2=switchboard_phone
            ),
            make_inbound_call(
                2, day, 1, tfnpantalla="999-000001", tfncontacto2=home_phone
            ),
            make_inbound_call(0, day, 1, tfncontacto2=home_phone),
            make_inbound_call(3, "2024-06-02", 1, tfnpantalla=home_phone),
            *(
                make_inbound_call(code, day, 1, tfnpantalla=switchboard_phone)
                for code in range(10, 20)
            ),
        ],
        acd_master=[acd(1, "tv")],
        campaign_lists=CAMPAIGN_LISTS,
    )
    result = phones.lead_match_by_phone(spark, source_dir)
    assert collect_by_key(result, "id_easy_code", "criteria") == {
        2: "CRITERIA 3",
        0: "CRITERIA 5",
    }


def test_campaign_fallbacks_apply_in_priority_order(spark, sources):
    def make_profile(
        prospect_id,
        creation=None,
        original=None,
        current=None,
        related_id=None,
        day="2024-01-01",
    ):
        return (str(prospect_id), related_id, creation, original, None, current, day)

    source_dir = sources(
        opportunity_events=[
            *map(prospect, range(1, 8)),
            make_event("booked", 6, None, booker_user="Bo"),
        ],
        contact_profiles=[
            make_profile(1, creation="own"),
            make_profile(2, creation=" related ", related_id="1.0"),
            make_profile(2, creation="later", day="2024-01-02"),
            make_profile(3, creation="SP_Referidos", original="original"),
            make_profile(4, creation="SP_TC1", current="loses to the list"),
            make_profile(5, current="dated"),
            make_profile(5, current="undated", day="sin fecha"),
        ],
        prospect_campaigns=[
            (3, "loses to the original"),
            (4, "listed b"),
            (4, "listed a"),
        ],
        call_agents=[("bO", "north", "1"), ("BO", "east", "866")],
        campaign_lists=[
            {"list_name": "desks", "campana": "north", "campana_altitude": "default"}
        ],
    )
    result = collect_by_key(
        queries.campaign_creation(spark, source_dir), "id_prospect", "campaign_creation"
    )
    expected = ["related", "related", "original", "listed a", "undated", "default"]
    assert result == {**dict(enumerate(expected, start=1)), 7: "No Identificado"}


def test_snapshot_dates_and_exclusion_reasons(spark, sources):
    sentinel_dates = {
        "end_construction_date": "1970-01-01",
        "visit_appointment_date": "1980-01-01",
    }
    events = [
        prospect(1),
        make_event("booked", 1, None, **sentinel_dates),
        prospect(2, center=None, owner="tlvcko"),
        make_event("booked", 2, None, visit_appointment_date="2024-06-05 08:00"),
        prospect(3, segment_subtype="Comunidad"),
        make_event("installed", 3, "2025-01-10 08:00"),
        prospect(4, segment_subtype="Comunidad", center=None),
        prospect(5, owner=None, campaign_standard="La Caixa"),
        prospect(6, acd_description=" restd 1"),
        make_event("closed", 6, None, change_reason="Duplicado"),
    ]
    source_dir = sources(
        opportunity_events=events, acd_master=[acd(1, "tv"), acd(1, "radio")]
    )
    assert collect_by_key(
        queries.snapshot_criteria(spark, source_dir), "id_prospect", "dh_foto"
    ) == {
        1: parse_timestamp("2024-06-01 12:00"),
        2: parse_timestamp("2024-06-05 10:00"),
        3: parse_timestamp("2025-01-10 09:00"),
    }
    assert sorted(
        collect_tuples(
            snapshot_exclusions(spark, source_dir).select("id_prospect", "rule")
        )
    ) == [
        (4, "cost_center"),
        (4, "premises"),
        (5, "origin"),
        (5, "owner"),
        (6, "closure"),
        (6, "routing"),
    ]


def test_visit_totals_include_grand_total_for_empty_input(spark, sources):
    assert collect_tuples(snapshot_visit_totals(spark, sources())) == [
        ("total", None, None, 0, 0, 0)
    ]


def test_open_ended_period_restatement_reports_gained_changed_and_lost_attributions(
    spark, sources
):
    source_dir = sources(
        opportunity_events=[
            prospect(prospect_id, code=prospect_id) for prospect_id in (1, 2, 3, 4)
        ],
        inbound_calls=[
            *(make_inbound_call(code, "2024-04-01", 2) for code in (1, 2)),
            *(make_inbound_call(code, "2024-05-01", 1) for code in (2, 4)),
        ],
        outbound_calls=[(3, "Spring", "2024-05-01", "WEB", "RESTD 3")],
        acd_master=[
            acd(1, "tv"),
            acd(2, "radio", end=None),
            acd(3, "RELLAMADA", end=None),
        ],
        origin_master=[make_origin("web", "search")],
        campaign_lists=CAMPAIGN_LISTS,
    )
    result = master_fix_restatement(spark, source_dir)
    assert collect_by_key(
        result, "id_prospect", "change_type", "old_channel_cdm", "new_channel_cdm"
    ) == {
        1: ("gained", None, "RADIO"),
        2: ("changed", "TV", "RADIO"),
        3: ("lost", "SEARCH", None),
    }


def test_closing_reasons_are_grouped_by_keyword_and_spelling(spark, sources):
    expected = {
        "Precio alto: obra aplazada": ("PRICE", 3),
        " muy caro\t": ("PRICE", 3),
        "Otros: la cuota": ("PRICE", 3),
        "Sin interés": ("NOT INTERESTED", 2),
        "SIN INTERES": ("NOT INTERESTED", 2),
        "Mudanza próxima": ("MUDANZA PROXIMA", 3),
        "mudanza proxima: en mayo": ("MUDANZA PROXIMA", 3),
        "Próximas mudanzas": ("MUDANZA PROXIMA", 3),
        "???": ("UNEXPLAINED", 1),
    }
    events = [
        make_event("closed", 1, None, change_reason=reason)
        for reason in [*expected, " ", None]
    ]
    result = closing_reason_grouping(spark, sources(opportunity_events=events * 2))
    assert (
        collect_by_key(result, "change_reason", "theme", "theme_closures") == expected
    )


def test_shared_word_prefix_alone_does_not_group_reasons(spark, sources):
    unrelated = [
        "Cliente interesado",
        "Cliente internado",
        "Contrato vigente",
        "Contrario vigente",
    ]
    unrelated += [
        "Instalada",
        "Instalador",
        "Otros: hablar con Carolina",
        "Obrador",
        "Da la cara",
    ]
    equivalents = {
        "clientes interesadas": unrelated[0],
        "Instaladores": unrelated[5],
        "Precios": "Muy caro",
    }
    reasons = [*unrelated, *equivalents, "Muy caro"]
    events = [make_event("closed", 1, None, change_reason=reason) for reason in reasons]
    result = closing_reason_grouping(spark, sources(opportunity_events=events))
    themes = collect_by_key(result, "change_reason", "theme")
    assert len({themes[reason] for reason in unrelated} - set(LOSS_THEMES)) == len(
        unrelated
    )
    assert all(themes[reason] == themes[other] for reason, other in equivalents.items())


def test_keyword_themes_mostly_match_manual_labels(spark, sources, medium_dir):
    label_names = "DUPLICATE CANCELLED MISTAKE COMPETITOR PRICE UNREACHABLE NO_INTEREST CONSTRUCTION"
    label_by_theme = dict(
        zip(LOSS_THEMES, [*label_names.split(), "OUT_OF_AREA"], strict=True)
    )
    reviews_df = spark.read.parquet(source_path(medium_dir, "closing_reason_reviews"))
    manual_labels = collect_tuples(reviews_df.select("change_reason", "theme").dropna())
    events = [
        make_event("closed", 1, None, change_reason=reason)
        for reason, _ in manual_labels
    ]
    result = closing_reason_grouping(spark, sources(opportunity_events=events))
    themes = collect_by_key(
        result.filter(result.theme.isin(*LOSS_THEMES)), "change_reason", "theme"
    )
    matches = [
        label_by_theme[themes[reason]] == label
        for reason, label in manual_labels
        if reason in themes
    ]
    assert len(matches) > 0.25 * len(manual_labels) and sum(matches) > 0.8 * len(
        matches
    )
