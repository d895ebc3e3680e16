"""Test index-based decontamination against a brute-force search. Benchmark items are synthetic."""

import random
import re

import pytest

from funnelhouse.llm.corpus import materialize_and_free_shuffles
from funnelhouse.llm.decontamination import detect_contamination, decontaminate
from funnelhouse.llm.positional_index import build_index, search_index
from tests.builders import make_dataframe
from tests.comparison import assert_same_rows, collect_tuples
from tests.llm.corpora import ascii_lower, documents, generate_text, with_edge_case_rows

ITEMS_SCHEMA = "item_id bigint, text string"


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def find_match_end(doc_words, start, phrase, slop):
    """Return the exclusive end of the shortest match beginning at `start`, or None."""
    remaining = list(phrase)
    for pos in range(start, min(start + len(phrase) + slop, len(doc_words))):
        if doc_words[pos] == remaining[0]:
            remaining.pop(0)
        if not remaining:
            return pos + 1
    return None


def brute_force_contamination(rows, items, window, slop):
    for doc_id, text in rows:
        doc_words, hit_positions, matched_ids = words(text), set(), set()
        for item_id, item_words in (
            (item_id, words(item_text)) for item_id, item_text in items
        ):
            for offset in range(max(len(item_words) - window + 1, bool(item_words))):
                phrase = item_words[offset : offset + window]
                for start in (
                    pos for pos, word in enumerate(doc_words) if word == phrase[0]
                ):
                    if end := find_match_end(doc_words, start, phrase, slop):
                        hit_positions.update(range(start, end))
                        matched_ids.update([] if item_id is None else [str(item_id)])
        is_contaminated = bool(hit_positions) and 20 * len(hit_positions) >= len(
            doc_words
        )
        yield doc_id, len(doc_words), len(hit_positions), ",".join(
            sorted(matched_ids)
        ), is_contaminated


def collect_contamination_report(report_df):
    item_ids_expr = "array_join(item_ids, ',')"
    return collect_tuples(
        report_df.selectExpr(
            "doc_id", "n_words", "n_hit", item_ids_expr, "contaminated"
        )
    )


@pytest.mark.parametrize(("window", "slop"), [(13, 0), (4, 0), (5, 2)])
def test_contamination_matches_brute_force_search(spark, window, slop):
    rng = random.Random(window)
    items = [(n, generate_text(n, rng.randint(3, 30), 12)) for n in range(12)]
    items += [
        items[0],
        (12, items[1][1]),
        (None, "Ünï cödé"),
        (13, None),
        (14, "?!"),
        (15, "ONE"),
    ]
    texts = []
    for n in range(60):
        excerpt = rng.choice(items[:12])[1].split()[rng.randrange(3) :]
        texts.append(
            f"{generate_text(n + 50, n * 3, 12)} {rng.choice([' ', ',-']).join(excerpt).upper()}"
        )
    rows = with_edge_case_rows(texts)
    report_df = detect_contamination(
        documents(spark, rows), make_dataframe(spark, ITEMS_SCHEMA, items), window, slop
    )
    assert_same_rows(
        collect_contamination_report(report_df),
        list(brute_force_contamination(rows, items, window, slop)),
    )


def test_near_matches_respect_word_order_and_document_boundaries(spark):
    texts = ["x a b", "c d", "a b x c d", "a c b d", "a x x b c d", "x a b c d"]
    ordered_df = make_dataframe(
        spark, "doc_id bigint, text string", enumerate(texts)
    ).coalesce(1)
    index_df = materialize_and_free_shuffles(build_index(ordered_df))
    items_df = make_dataframe(
        spark, ITEMS_SCHEMA, [(7, "a b c d"), (8, "a c b"), (9, "nowhere")]
    )
    matches_df = search_index(index_df, items_df, slop=1, block_bytes=8).drop(
        "segment", "slot"
    )
    expected = [(2, "7", 0, 5, False), (3, "8", 0, 3, True), (5, "7", 1, 5, True)]
    assert sorted(collect_tuples(matches_df)) == expected


def test_drops_documents_at_five_percent_overlap_and_preserves_columns(spark):
    excerpt = " ".join(f"q{n}" for n in range(13))
    texts = [f"{generate_text(1, n)} {excerpt}" for n in (247, 248, 700_000)]
    docs_df = documents(spark, [*texts, None])
    items_df = make_dataframe(spark, ITEMS_SCHEMA, [(1, excerpt)])
    assert_same_rows(
        collect_tuples(decontaminate(docs_df, items_df)),
        collect_tuples(docs_df.filter("doc_id > 0")),
    )
    assert (2, 700_013, 13, "1", False) in collect_contamination_report(
        detect_contamination(docs_df, items_df)
    )


def test_empty_corpus_or_benchmark_reports_no_contamination(spark):
    assert (
        collect_contamination_report(
            detect_contamination(
                documents(spark, []), make_dataframe(spark, ITEMS_SCHEMA, [(1, "a")])
            )
        )
        == []
    )
    report_df = detect_contamination(
        documents(spark, ["a", None]), make_dataframe(spark, ITEMS_SCHEMA, [])
    )
    assert sorted(collect_contamination_report(report_df)) == [
        (0, 1, 0, "", False),
        (1, 0, 0, "", False),
    ]
