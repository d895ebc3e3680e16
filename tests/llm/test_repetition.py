"""Rolling-hash repetition metrics match brute-force n-gram counts."""

from collections import defaultdict

from funnelhouse.llm.repetition import RepetitionRules, compute_repetition_coverage
from tests.comparison import assert_same_rows, collect_tuples
from tests.llm.corpora import (
    documents,
    generate_text,
    split_on_whitespace,
    with_edge_case_rows,
)


def brute_force_repetition_metrics(doc_id, text, rules=RepetitionRules()):
    words = split_on_whitespace(text)
    word_chars = sum(map(len, words))

    def get_repeated_positions(n, skip_occurrences):
        ngram_starts = defaultdict(list)
        for start in range(len(words) - n + 1):
            ngram_starts[tuple(words[start : start + n])].append(start)
        repeat_starts = (
            start
            for starts in ngram_starts.values()
            if starts[1:]
            for start in starts[skip_occurrences:]
        )
        return {i for start in repeat_starts for i in range(start, start + n)}

    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    line_chars = sum(map(len, lines))
    line_coverage = (line_chars - sum(map(len, set(lines)))) / max(line_chars, 1)
    limits = rules.max_ngram_coverage
    ngram_coverage = {
        n: sum(len(words[i]) for i in get_repeated_positions(n, 1)) / max(word_chars, 1)
        for n in limits
    }
    repeated_word_count = len(get_repeated_positions(5, 0))
    base_failed = len(words) < 10 or 100 * repeated_word_count > 20 * len(words)
    within_limits = line_coverage <= rules.max_line_coverage and all(
        ngram_coverage[n] <= limits[n] for n in limits
    )
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    counts = (
        len(words),
        word_chars,
        symbol_count,
        len(lines) - len(set(lines)),
        repeated_word_count,
    )
    return (
        doc_id,
        *counts,
        base_failed,
        within_limits and not base_failed,
        line_coverage,
        *ngram_coverage.values(),
    )


def test_all_metrics_match_brute_force(spark):
    texts = [
        generate_text(n, 5 * n, 2 + n % 9).replace("w1 ", "é|\n") for n in range(80)
    ]
    rows = with_edge_case_rows(
        [*texts, generate_text(0, 40_000).replace("w", "w" * 60), "a b c d e " * 2]
    )
    actual = collect_tuples(compute_repetition_coverage(documents(spark, rows)))
    assert_same_rows(actual, [brute_force_repetition_metrics(*row) for row in rows])
    assert {row[6:8] for row in actual} >= {(True, False), (False, True)}
    assert collect_tuples(compute_repetition_coverage(documents(spark, []))) == []


def test_limits_are_inclusive_and_coverage_is_character_weighted(spark):
    def repeat_around_filler(phrase, filler_count):
        return " ".join([phrase, *(f"own{n}" for n in range(filler_count)), phrase])

    long_words = " ".join(letter * 30 for letter in "abcde")
    texts = [
        repeat_around_filler("a b c d e", 40),
        repeat_around_filler("a b c d e", 39),
        repeat_around_filler(long_words, 40),
        repeat_around_filler("a", 7),
    ]
    result = compute_repetition_coverage(documents(spark, texts)).select(
        "doc_id", "base_failed", "kept"
    )
    expected = [(0, False, True), (1, True, False), (2, False, False), (3, True, False)]
    assert sorted(collect_tuples(result)) == expected
