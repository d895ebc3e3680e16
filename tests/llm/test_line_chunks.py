"""Test that duplicate blocks of lines are removed at any position and other text is preserved."""

import random
from itertools import combinations_with_replacement

import pytest

from funnelhouse.llm import line_chunks
from funnelhouse.llm.line_chunks import (
    ChunkingConfig,
    dedup_lines,
    remove_repeated_chunks,
)
from tests.comparison import assert_same_rows, collect_tuples
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text


def make_lines(prefix, count):
    return [f"{prefix} line {number}" for number in range(count)]


def collect_deduplicated_texts(docs_df, config=ChunkingConfig()):
    return dict(
        collect_tuples(
            remove_repeated_chunks(docs_df, config).select("original.doc_id", "text")
        )
    )


def brute_force_chunk_dedup(texts, config=ChunkingConfig()):
    """Deduplicate the corpus sequentially, tracking previously seen line blocks of every length."""
    seen = set()
    for text in texts:
        lines, removed_indices = text.split("\n"), set()
        nonblank_indices = [i for i, line in enumerate(lines) if line.strip()]
        boundaries = [-1, *nonblank_indices, len(lines)]
        for first, last in combinations_with_replacement(
            range(len(nonblank_indices)), 2
        ):
            block = tuple(lines[nonblank_indices[first] : nonblank_indices[last] + 1])
            size_bytes = sum(len(line.encode()) for line in block if line.strip())
            is_long_enough = (
                last - first + 1 >= config.min_lines
                or size_bytes >= config.paragraph_bytes
            )
            if is_long_enough and block in seen:
                removed_indices.update(
                    range(boundaries[first] + 1, boundaries[last + 2])
                )
            seen.add(block)
        yield "\n".join(
            line for i, line in enumerate(lines) if i not in removed_indices
        )


def generate_overlapping_texts():
    rng = random.Random(2)
    blocks = [make_lines(f"block {n}", n + 1) for n in range(12)] + [
        [""],
        [" ", ""],
        [generate_text(1, 80)],
    ]
    return [
        "\n".join(
            line
            for _ in range(5)
            for line in rng.choice([*blocks, make_lines(f"own {n}", 2)])
        )
        for n in range(80)
    ]


@pytest.mark.parametrize(
    "rule", [ChunkingConfig(), ChunkingConfig(paragraph_bytes=44, min_lines=4)]
)
def test_dedup_matches_brute_force_reference(spark, rule):
    texts = generate_overlapping_texts()
    expected = dict(enumerate(brute_force_chunk_dedup(texts, rule)))
    assert (
        collect_deduplicated_texts(documents(spark, texts), rule)
        == expected
        != dict(enumerate(texts))
    )


def test_keeps_only_first_copy_of_short_blocks_regardless_of_context(spark):
    blocks = [make_lines(f"block {size}", size) for size in range(2, 9)]
    blocks.append(["Heading", generate_text(1, 80), "Signature"])
    texts, expected = [], []
    for block in blocks:
        for copy_index in range(12):
            before = f"before {len(texts)}"
            after = f"after {len(texts)}"
            texts.append("\n".join([before, *block, after]))
            expected.append(f"{before}\n{after}" if copy_index else texts[-1])
    assert collect_deduplicated_texts(documents(spark, texts)) == dict(
        enumerate(expected)
    )


def test_hash_collisions_do_not_remove_unique_chunks(spark, monkeypatch):
    def mark_all_chunks_as_candidates(chunked_df):
        return chunked_df.selectExpr(
            "key", "sequence(0, size(chunks) - 1) AS suspects"
        ).distinct()

    monkeypatch.setattr(line_chunks, "_suspects", mark_all_chunks_as_candidates)
    texts = generate_overlapping_texts()
    assert collect_deduplicated_texts(documents(spark, texts)) == dict(
        enumerate(brute_force_chunk_dedup(texts))
    )


def test_removes_shifted_duplicate_block_from_short_and_long_texts(spark):
    footer = make_lines("footer", 60)
    bodies = [make_lines("a", 3), make_lines("b", 4), make_lines("c", 100_000)]
    texts = collect_deduplicated_texts(
        documents(spark, ["\n".join([*body, *footer, body[0] * 2]) for body in bodies])
    )
    assert set(footer) <= set(texts[0].split("\n"))
    for doc_id in (1, 2):
        remaining_lines = set(texts[doc_id].split("\n"))
        assert set(bodies[doc_id]) <= remaining_lines and not remaining_lines & set(
            footer
        )


def test_preserves_schema_and_edge_case_rows_and_drops_duplicate_rows(spark):
    paragraph = generate_text(1, 80)
    unchanged_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (10, paragraph),
        (11, "Short."),
        (12, "Short."),
        (13, ""),
    ]
    rows = [
        *unchanged_rows,
        (10, paragraph),
        (20, f"Ünique\n{paragraph}"),
        (None, paragraph),
    ]
    expected_df = documents(spark, [*unchanged_rows, (20, "Ünique")])
    result_df = dedup_lines(documents(spark, rows))
    assert result_df.dtypes == expected_df.dtypes
    assert_same_rows(collect_tuples(result_df), collect_tuples(expected_df))
    assert collect_tuples(dedup_lines(documents(spark, []))) == []
