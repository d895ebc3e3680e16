"""Tests for the flat JSON fast path in event parsing and field pruning in event compaction."""

from funnelhouse.functions.parsing import (
    parse_json_sql,
    is_flat_object_sql,
    extract_json_text_sql,
)
from funnelhouse.models.events import parse_events
from funnelhouse.models.state import compact_events
from funnelhouse.sources.schemas import ALL_SCHEMAS, EVENTS
from tests.builders import make_event, make_dataframe
from tests.comparison import collect_by_key

# Synthetic test data; some entries in OTHER_DOCUMENTS are deliberately malformed.
FLAT_DOCUMENTS = (
    '{"costCenter":"1"}',
    '{"costCenter": " 1 ", "a": null}',
    '{"costCenter":""}',
    '{"costCenter":"1","costCenter":"2"}',
    '{"costCenter":"1","costCenter":null,"a":"3"}',
    '{"a":"costCenter",":":"4","xcostCenter":"5","costcenter":"6"}',
)
OTHER_DOCUMENTS = (
    '{"costCenter":7}',
    '{"costCenter" : "8"}',
    '{"costCenter":"ñ"}',
    '{"cost\\u0043enter":"9"}',
    '{"a":{"costCenter":"1"}}',
    '{"costCenter":"1"} x',
    '{"costCenter":"1",}',
    "{" + '"a":"b",' * 5_000 + '"costCenter":"1"}',
)


def test_flat_json_fast_path_matches_full_parser(spark):
    texts = FLAT_DOCUMENTS + OTHER_DOCUMENTS
    raw_df = make_dataframe(
        spark,
        ALL_SCHEMAS[EVENTS],
        [make_event("updated", 1, None, ownership=t) for t in texts],
    )
    value_sql = extract_json_text_sql(
        "ownership", parse_json_sql("ownership", ["costCenter"]), "costCenter"
    )
    expected = collect_by_key(
        raw_df.selectExpr("event_id", f"{value_sql} AS value"), "event_id", "value"
    )
    assert collect_by_key(parse_events(raw_df), "event_id", "cost_center") == expected
    flat_df = raw_df.filter(is_flat_object_sql("ownership"))
    assert set(collect_by_key(flat_df, "ownership", "event_id")) == set(FLAT_DOCUMENTS)


def test_compaction_keeps_fields_only_for_relevant_feeds(spark):
    rows = [
        make_event(feed, 1, "2024-06-01", opportunity_id="a")
        for feed in ("created", "booked")
    ]
    compacted_df = compact_events(
        parse_events(make_dataframe(spark, ALL_SCHEMAS[EVENTS], rows))
    )
    actual = collect_by_key(
        compacted_df, "feed", "id_opportunity", "opportunity_number"
    )
    assert actual == {"created": ("a", "OP-1"), "booked": (None, None)}
