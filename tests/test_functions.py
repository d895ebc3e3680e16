"""Tests for parsing malformed text, JSON and timezone-naive timestamps."""

from datetime import date
from decimal import Decimal

from pyspark.sql.functions import col, expr

from funnelhouse.functions import parsing, text, times
from funnelhouse.models.events import parse_events
from funnelhouse.sources.schemas import SOURCE_SCHEMAS
from tests.builders import parse_timestamp, make_dataframe
from tests.comparison import collect_tuples


def assert_maps_values(spark, function, data_type, expected):
    df = make_dataframe(spark, f"value {data_type}", [(value,) for value in expected])
    assert dict(collect_tuples(df.select("value", function("value")))) == expected


def test_parse_id_rounds_decimals_half_away_from_zero(spark):
    valid = {
        "12": 12,
        " 12 ": 12,
        "0012": 12,
        "+12.4": 12,
        "12.5": 13,
        "-12.5": -13,
        ".5": 1,
    }
    valid |= {"12.": 12, "1.2E1": 12, "125e-1": 13, str(2**63 - 1): 2**63 - 1}
    valid |= {
        "1e-10000": 0,
        "-1e-99999999999": 0,
        "0e10000": 0,
        f"0.{'0' * 10_000}7e10001": 7,
    }
    invalid = ["", " ", "12\t", "12\n", "1 2", "1,2", "0x1F", "NaN", "1e", "١٢", None]
    too_large = [str(2**63), f"{2**63 - 1}.5", "1e40", "1e999999999", "1e2147483647"]
    assert_maps_values(
        spark, parsing.parse_id, "string", valid | dict.fromkeys(invalid + too_large)
    )


def test_long_profile_ids_are_scaled_down_exactly(spark):
    expected = {
        Decimal("74999999999999"): 7,
        Decimal("75000000000000"): 8,
        Decimal("-75000000000000"): -8,
        Decimal("9" * 38): None,
        Decimal(0): 0,
        None: None,
    }
    scaled_id = expr(parsing.scale_down_id_sql("value", 13))
    assert_maps_values(spark, lambda _: scaled_id, "decimal(38,0)", expected)


def test_parse_load_stamp_returns_null_for_invalid_timestamps(spark):
    invalid = [
        "20230229000000",
        "20241301000000",
        "20240101240000",
        "20240101000060",
        "0",
        None,
    ]
    expected = {
        "20240310023000123": parse_timestamp("2024-03-10 02:30"),
        **dict.fromkeys(invalid),
    }
    assert_maps_values(spark, parsing.parse_load_stamp, "string", expected)


def test_is_loaded_before_requires_valid_timestamp_before_cutoff(spark):
    before_cutoff = ["20240930235959999", "20240229000000", "20240101000000"]
    excluded = [
        "20241001000000",
        "20230229000000",
        "20240431000000",
        "20240101240000",
        "0",
        "",
    ]
    expected = dict.fromkeys(before_cutoff, True) | dict.fromkeys(excluded, False)
    cutoff = parse_timestamp("2024-10-01")
    assert_maps_values(
        spark, lambda value: parsing.is_loaded_before(value, cutoff), "string", expected
    )


def test_parse_iso_timestamp_accepts_date_only_values(spark):
    valid = ["2024-03-10", "2024-03-10T02:30:00", "2024-03-10 02:30:00.250"]
    invalid = ["2024", "2024-02-30 10:00:00", "10/03/2024", "now", "", None]
    expected = {value: parse_timestamp(value) for value in valid} | dict.fromkeys(
        invalid
    )
    assert_maps_values(
        spark,
        lambda value: expr(parsing.parse_iso_timestamp_sql(value)),
        "string",
        expected,
    )


def test_parse_events_extracts_values_and_flags_malformed_json(spark):
    # The malformed documents are synthetic test data.
    expected = {
        '{"costCenter": " 8\\u00e9 "}': (" 8é ", False),
        '{"costCenter": 101}': ("101", False),
        '{"costCenter": 101.0}': ("101.0", False),
        '{"costCenter": {"z": [1, true], "a": null}}': (
            '{"z":[1,true],"a":null}',
            False,
        ),
        '{"costCenter": null}': (None, False),
        '{"costcenter": "1"}': (None, False),
        '[{"costCenter": "1"}]': (None, False),
        '{"costCenter":"101","ownerUserId":"ana","note":1,"note":2}': ("101", False),
        '{"costCenter": "1", "costCenter": "2", "seal": []}': ("2", False),
        "5": (None, False),
        "null": (None, False),
        '{"costCenter":"101"},"x":1': (None, True),
        '{"costCenter":"101"}}] junk': (None, True),
        '{"costCenter":"101"},{"seal":0}] junk': (None, True),
        '{"costCenter": "1", "size": NaN}': (None, True),
        '{"costCenter": "1", "note": "line\nbreak"}': (None, True),
        "  ": (None, False),
        None: (None, False),
        '{"costCenter": "1", "own': (None, True),
        '{"costCenter": "1"} and more': (None, True),
        "{'costCenter': '1'}": (None, True),
        "\t": (None, True),
    }
    raw_df = make_dataframe(
        spark,
        SOURCE_SCHEMAS["opportunity_events"],
        [{"ownership": d} for d in expected],
    )
    parsed_df = parse_events(raw_df, keep=["ownership"]).select(
        "ownership", "cost_center", "bad_json"
    )
    assert {
        document: tuple(rest) for document, *rest in collect_tuples(parsed_df)
    } == expected


def test_to_local_time_handles_both_dst_transitions(spark):
    expected = {
        "2024-03-31 00:59:59": "2024-03-31 01:59:59",
        "2024-03-31 01:00:00": "2024-03-31 03:00:00",
        "2024-10-27 00:30:00": "2024-10-27 02:30:00",
        "2024-10-27 01:30:00": "2024-10-27 02:30:00",
    }
    expected = {
        parse_timestamp(utc): parse_timestamp(local) for utc, local in expected.items()
    }
    assert_maps_values(spark, times.to_local_time, "timestamp_ntz", expected)


def test_timestamp_arithmetic_ignores_session_timezone_dst(spark):
    dst_gap_ts = times.timestamp_ntz_literal(parse_timestamp("2024-03-10 02:30:15.5"))
    result = spark.range(1).select(
        times.truncate_to_hour(dst_gap_ts),
        times.truncate_to_quarter(dst_gap_ts),
        times.seconds_between(
            times.timestamp_ntz_literal(parse_timestamp("2024-03-10")), dst_gap_ts
        ),
        dst_gap_ts + times.interval(days=1),
    )
    assert collect_tuples(result) == [
        (
            parse_timestamp("2024-03-10 02:00"),
            date(2024, 1, 1),
            9015.5,
            parse_timestamp("2024-03-11 02:30:15.5"),
        )
    ]


def test_text_predicates_handle_nulls(spark):
    not_blank_cases = {"a": True, "\t": True, " ": False, "": False, None: False}
    assert_maps_values(spark, text.not_blank, "string", not_blank_cases)
    not_in_cases = {"a": False, "b": True, None: True}
    assert_maps_values(
        spark,
        lambda value: text.is_null_or_not_in(value, ["a"]),
        "string",
        not_in_cases,
    )
    contains_none_cases = {"xay": False, "xAy": True, None: None}
    assert_maps_values(
        spark,
        lambda value: text.contains_none(col(value), ["a", "b"]),
        "string",
        contains_none_cases,
    )
