"""The token-group similarity join finds exactly the same links as an all-pairs comparison."""

import random
from itertools import combinations

import pytest

from funnelhouse.llm import token_groups
from funnelhouse.llm.token_groups import (
    GROUP_TOKENS,
    drop_near_duplicates,
    cluster_similar_documents,
)
from tests.comparison import assert_same_rows, collect_tuples
from tests.llm.corpora import (
    ascii_lower,
    documents,
    generate_text,
    split_on_whitespace,
    with_edge_case_rows,
)


def brute_force_token_groups(rows, n, percent):
    def get_shingles(text):
        words = split_on_whitespace(ascii_lower(text))
        return {
            tuple(words[i : i + n]) for i in range(max(len(words) - n + 1, bool(words)))
        }

    shingle_sets = [get_shingles(text) for _, text in rows]
    labels, n_links = [doc_id for doc_id, _ in rows], [0] * len(rows)
    eligible_indices = [
        i
        for i, (doc_id, _) in enumerate(rows)
        if shingle_sets[i] and doc_id is not None
    ]
    for a, b in combinations(eligible_indices, 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if 100 * overlap >= percent * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            n_links[a], n_links[b] = n_links[a] + 1, n_links[b] + 1
            low, high = sorted([labels[a], labels[b]])
            labels = [low if label == high else label for label in labels]
    return list(
        zip((doc_id for doc_id, _ in rows), map(len, shingle_sets), labels, n_links)
    )


def apply_random_edits(rng, text, n_edits):
    words = text.split()
    for _ in range(n_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randrange(2)] = [f"e{rng.randrange(30)}"]
    return " ".join(words)


def generate_near_duplicate_chains():
    """Generate chains of near-duplicates by repeatedly applying small edits to earlier texts."""
    rng, texts = random.Random(9), []
    for chain_id in range(14):
        variants = [generate_text(chain_id, 6 + 12 * chain_id, 40)]
        for _ in range(14):
            variants.append(
                apply_random_edits(rng, rng.choice(variants[-3:]), rng.randrange(3))
            )
        texts += variants
    texts += [
        "A b",
        "a\nB",
        "a b c",
        "É",
        "é",
        texts[-1].upper(),
        "x y z " * 9,
        "y z x " * 4,
    ]
    return rng.sample(texts, len(texts))


@pytest.mark.parametrize(
    ("n", "percent", "count_links", "group_tokens"),
    [(3, 90, True, GROUP_TOKENS), (2, 60, True, 300), (5, 80, False, 300)],
)
def test_clusters_and_link_counts_match_brute_force(
    spark, n, percent, count_links, group_tokens
):
    rows = with_edge_case_rows(generate_near_duplicate_chains())
    result = cluster_similar_documents(
        documents(spark, rows), n, percent, count_links, group_tokens
    )
    expected = [
        row[: len(result.columns)] for row in brute_force_token_groups(rows, n, percent)
    ]
    assert_same_rows(collect_tuples(result), expected)


def test_deduplication_keeps_one_document_per_cluster_and_preserves_columns(spark):
    def make_numbered_text(prefix, n_words):
        return " ".join(f"{prefix}{n}" for n in range(n_words))

    long_text = generate_text(1, 600_000)
    retained_rows = [
        (1, make_numbered_text("a", 104)),
        (2, make_numbered_text("b", 104)),
        (3, make_numbered_text("b", 83)),
        (4, long_text),
    ]
    retained_rows += [(5, None), (6, ""), (7, ""), (None, make_numbered_text("a", 104))]
    duplicate_rows = [
        (8, make_numbered_text("a", 84)),
        (9, long_text + " and more"),
        retained_rows[0],
    ]
    result = drop_near_duplicates(documents(spark, retained_rows + duplicate_rows))
    assert_same_rows(
        collect_tuples(result), collect_tuples(documents(spark, retained_rows))
    )
    assert collect_tuples(drop_near_duplicates(documents(spark, []))) == []


def test_large_cluster_is_split_into_small_groups_with_few_candidate_pairs(
    spark, monkeypatch
):
    stats = {}

    def spy_neighbours(groups, min_percent, original=token_groups._neighbours):
        stats["largest"] = groups.selectExpr("max(size(members))").first()[0]
        stats["pairs"] = original(groups, min_percent).count()
        return original(groups, min_percent)

    monkeypatch.setattr(token_groups, "_neighbours", spy_neighbours)
    rng = random.Random(4)
    base_text = " ".join(f"w{n}" for n in range(150))
    docs_df = documents(
        spark,
        [*(apply_random_edits(rng, base_text, 2) for _ in range(3_000)), base_text],
    )
    clusters_df = cluster_similar_documents(
        docs_df, count_links=False, group_tokens=10_000
    )
    assert collect_tuples(clusters_df.groupBy("component_id").count()) == [(0, 3_001)]
    assert stats["largest"] < 150 and stats["pairs"] < 150
