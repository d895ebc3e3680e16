"""Test PII detection. All addresses, card numbers, phone numbers and identifiers are synthetic."""

import hashlib
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from funnelhouse.llm.mentions import BASE_KINDS, find_mentions
from funnelhouse.llm.personal_data import BootstrapConfig, find_personal_data
from funnelhouse.llm.queries import personal_data_spans
from tests.builders import make_dataframe
from tests.comparison import assert_same_rows, collect_tuples
from tests.llm.corpora import documents, with_edge_case_rows

FRAGMENTS = [
    *"@@..--+ ()_a1é",
    "b.c",
    "25",
    "256",
    "0007",
    "1.2.3",
    "4111 1111 1111 1111",
    "+34 ",
]


def is_luhn_valid(digits):
    values = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(value - 9 if value > 9 else value for value in values) % 10 == 0


def reference_base_spans(text):
    detectors = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda match, digits: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda match, _: max(map(int, match.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda _, digits: 12 <= len(digits) <= 19 and is_luhn_valid(digits),
        ),
        "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda _, digits: 9 <= len(digits) <= 15),
    }
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]
    return tuple(sorted(spans, key=lambda span: span[1]))


def collect_spans(spans_df):
    return [
        (doc_id, tuple(tuple(s.values()) for s in spans))
        for doc_id, spans in collect_tuples(spans_df)
    ]


def detect_identifiers(spark, texts, *args, **kwargs):
    doc_spans = collect_spans(
        find_personal_data(documents(spark, texts), *args, **kwargs)
    )
    return {
        texts[i][start:end]
        for i, spans in doc_spans
        for kind, start, end in spans
        if kind == "identifier"
    }


@settings(max_examples=1500, deadline=None, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join))
def test_base_spans_match_regex_reference(text):
    mentions = [m for m in find_mentions(text) if m["kind"] in BASE_KINDS]
    assert tuple(
        (m["kind"], m["start"], m["end"]) for m in mentions
    ) == reference_base_spans(text)


def test_scans_long_character_runs_in_linear_time():
    runs = [
        "a" * 500_000,
        "1" * 500_000,
        "1." * 200_000,
        "a@" * 200_000,
        "a-" * 200_000,
    ]
    assert find_mentions(" x ".join([*runs, "ana@example.com"]))[-1]["kind"] == "email"


def test_returns_ordered_base_spans_for_edge_case_rows(spark):
    texts = [
        "😀 4111111111111111@example.com, 10.0.0.1",
        "+1 (202) 555-0100, 999.1.1.1",
    ]
    rows = with_edge_case_rows(texts)
    expected = [(doc_id, reference_base_spans(text)) for doc_id, text in rows]
    assert expected[0][1] == (("email", 2, 30), ("card", 2, 18), ("ip", 32, 40))
    assert_same_rows(
        collect_spans(find_personal_data(documents(spark, rows))), expected
    )
    assert collect_tuples(find_personal_data(documents(spark, []))) == []


def test_bootstrapping_learns_patterns_from_previous_generation_matches(spark):
    first_gen_ids = {f"AB-{n}0000" for n in range(8)}
    second_gen_ids = {"ZZ-12345"}
    texts = [
        *(f"Please reach user{n}@example.com" for n in range(90)),
        *(f"Please reach {code}" for code in first_gen_ids),
        *(f"Member {code}" for code in first_gen_ids | second_gen_ids),
        "Please reach 2024-01-31",
        "Seen again elsewhere: ZZ-12345.",
        *(f"Part XY-{n}0000" for n in range(20)),
        *(f"Part part{n}@example.com" for n in range(6)),
    ]
    assert (
        detect_identifiers(spark, texts, settings=BootstrapConfig(0.7))
        == first_gen_ids | second_gen_ids
    )
    assert (
        detect_identifiers(spark, texts, settings=BootstrapConfig(0.7, generations=1))
        == first_gen_ids
    )


def test_pattern_support_counts_explicit_seeds_but_not_duplicates(spark):
    seed_ids = [f"K-{n}0000" for n in range(10)]
    texts = [
        *["Ticket ana@example.com"] * 50,
        *(f"Ticket {code}" for code in [*seed_ids, "K-77777"]),
    ]
    assert detect_identifiers(spark, texts) == set()
    seeds_df = make_dataframe(spark, "instance string", [(code,) for code in seed_ids])
    assert detect_identifiers(spark, texts, seeds_df) == {*seed_ids, "K-77777"}


def test_detects_short_codes_in_trusted_patterns_and_seeds_of_any_format(spark):
    expected = {
        "Please reach jdoe42": ["jdoe42"],
        "Please reach AB-123": ["AB-123"],
        "Please reach 417": ["417"],
        "Please reach out": [],
        "Please reach 3rd": [],
        "Then jdoe42 read 417 pages on mp3": ["jdoe42"],
        "Written by José_M, x7 and 88, not by José": ["José_M", "x7", "88"],
        "Ask jdoe.": ["jdoe"],
    }
    texts = [*expected, *(f"Please reach user{n}@example.com" for n in range(90))]
    seeds_df = make_dataframe(
        spark, "instance string", zip(["josé_m", "X7", "88", "jdoe"])
    )
    spans_by_doc = dict(
        collect_spans(find_personal_data(documents(spark, texts), seeds_df))
    )
    assert {
        t: [t[start:end] for _, start, end in spans_by_doc[n]]
        for n, t in enumerate(expected)
    } == expected


def test_personal_data_query_returns_counts_and_digests(spark, small_dir, sample_rows):
    results_by_doc = {
        row[0]: row[1:] for row in collect_tuples(personal_data_spans(spark, small_dir))
    }
    for doc_id, text in sample_rows:
        *counts, digest, spans = results_by_doc[doc_id]
        base_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in reference_base_spans(text)
        )
        assert counts == [
            base_spans.count(kind) for kind in ("email", "ip", "card", "phone")
        ]
        assert digest == hashlib.sha256(base_spans.encode()).hexdigest()
        assert (
            ",".join(span for span in spans.split(",") if "identifier" not in span)
            == base_spans
        )
