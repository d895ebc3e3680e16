"""Sketch estimates and Markov attribution agree with exact, brute-force results."""

import re
from collections import Counter
from datetime import timedelta
from itertools import combinations

import pytest

from funnelhouse.quality.freshness import approx_arrival_lag
from funnelhouse.reports import reach
from funnelhouse.reports.markov import markov_channel_attribution
from funnelhouse.specifications import specification
from tests.builders import (
    CAMPAIGN_LISTS,
    acd,
    parse_timestamp,
    make_inbound_call,
    make_contact_profile,
    make_event,
)
from tests.comparison import assert_same_rows, connect, collect_tuples


def query_specification(source_dir, name, statement):
    with connect(source_dir) as connection:
        return connection.sql(
            f"WITH given AS ({specification(name)}) {statement}"
        ).fetchall()


@pytest.fixture(params=["tangled_dir", "large_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_reach_is_within_five_percent(spark, folder):
    expected = query_specification(
        folder,
        "contacts_unified",
        """SELECT coalesce(source_table, 'ALL'), coalesce(month, 'ALL'), count(*),
            count(DISTINCT id_easy_code)
        FROM (SELECT *, strftime(dh_campaign_entry, '%Y-%m') AS month FROM given)
        WHERE id_easy_code <> 0 AND month IS NOT NULL GROUP BY CUBE (source_table, month)""",
    )
    result = collect_tuples(reach.approx_contact_reach(spark, folder))
    for estimated, exact in zip(sorted(result), sorted(expected), strict=True):
        assert estimated[:3] == exact[:3]
        assert estimated[3] == pytest.approx(exact[3], rel=0.05, abs=2)


def test_campaign_overlap_is_within_five_percent_of_the_union(spark, folder):
    audiences = query_specification(
        folder,
        "contacts_unified",
        """SELECT upper(trim(campaign_name, ' ')) AS name, list(DISTINCT id_easy_code) FROM given
        WHERE id_easy_code <> 0 AND name <> '' GROUP BY ALL ORDER BY name""",
    )
    pairs = combinations([(name, set(codes)) for name, codes in audiences], 2)
    result = sorted(collect_tuples(reach.approx_campaign_overlap(spark, folder)))
    for row, ((name_a, a), (name_b, b)) in zip(result, pairs, strict=True):
        assert row[:2] == (name_a, name_b)
        assert row[2:] == pytest.approx(
            (len(a | b), len(a & b)), abs=max(3, 0.05 * len(a | b))
        )


def test_all_frequent_phones_are_found_with_their_counts(spark, folder):
    columns = "first_phone_contact, second_phone_contact, screen_phone_number"
    rows = query_specification(
        folder, "contacts_unified", f"SELECT {columns} FROM given"
    )
    counts = Counter(re.sub("[^0-9]", "", phone or "") for row in rows for phone in row)
    del counts[""]
    total = counts.total()
    expected = [(phone, n, total) for phone, n in counts.items() if n * 1000 >= total]
    assert expected
    assert_same_rows(
        collect_tuples(reach.approx_frequent_phones(spark, folder)), expected
    )


def test_markov_attribution_handles_thousands_of_channels_and_a_long_loop(
    spark, sources
):
    acd_ids = range(1_000, 3_100)
    start = parse_timestamp("2024-01-01")
    # Contact 1 alternates between two channels; every other contact uses one unique channel.
    calls = [
        make_inbound_call(1, start + timedelta(seconds=n), 1_000 + n % 2)
        for n in range(5_000)
    ]
    calls += [make_inbound_call(acd_id, start, acd_id) for acd_id in acd_ids[2:]]
    conversion_events = [
        make_event(feed, code, None, integrations=make_contact_profile(code))
        for code in (1, 2_000, 3_000)
        for feed in ("created", "installed")
    ]
    source_dir = sources(
        opportunity_events=conversion_events,
        inbound_calls=calls,
        acd_master=[acd(acd_id, str(acd_id)) for acd_id in acd_ids],
        campaign_lists=CAMPAIGN_LISTS,
    )
    n_journeys = len(acd_ids) - 1
    converting_channels = (1_000, 1_001, 2_000, 3_000)
    expected = [
        (str(n), 1, 3 / n_journeys, (3 - (n in converting_channels)) / n_journeys)
        for n in acd_ids
    ]
    assert_same_rows(
        collect_tuples(markov_channel_attribution(spark, source_dir)), expected
    )


def test_empty_input_returns_only_zero_grand_total(spark, sources):
    source_dir = sources()
    assert collect_tuples(reach.approx_contact_reach(spark, source_dir)) == [
        ("ALL", "ALL", 0, 0)
    ]
    for query in (
        reach.approx_frequent_phones,
        approx_arrival_lag,
        markov_channel_attribution,
    ):
        assert collect_tuples(query(spark, source_dir)) == []
