"""Quality filters based on repetition within a document.

Word n-grams are compared by 64-bit rolling hashes. An n-gram can only repeat if its (n-1)-word
prefix does, so hashes are extended only at the remaining candidate positions.
"""

from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest, lit

from funnelhouse.functions.columns import all_of
from funnelhouse.llm.arrays import (
    HASH_BASE,
    offsets_to_row_indices,
    row_sums,
    find_run_offsets,
    mix_hash64,
)
from funnelhouse.llm.corpus import select_id_and_text
from funnelhouse.llm.words import (
    NOT_WHITE_SPACE,
    TokenizedTexts,
    byte_classes,
    split_words,
    iter_text_blocks,
    utf8_bytes,
)

_SYMBOLS = byte_classes(rb"[#*$%&|<>]")
_WHITE_SPACE = " \t\n\v\f\r"
_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_LINE_SIZE_COLUMNS = ("line_chars", "dup_line_chars")

# Maximum fraction of characters in duplicate n-grams, keyed by n (Rae et al. 2021, table A1).
_NGRAM_LIMITS = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}


@dataclass(frozen=True)
class RepetitionRules:
    """Thresholds a document must satisfy to pass the repetition filter."""

    min_words: int = 10
    window_words: int = 5
    max_repeat_percent: int = 20
    max_line_coverage: float = 0.20
    max_ngram_coverage: Mapping[int, float] = field(default_factory=_NGRAM_LIMITS.copy)


def compute_repetition_coverage(
    docs: DataFrame, rules: RepetitionRules = RepetitionRules()
) -> DataFrame:
    """Compute repetition metrics and a `kept` flag for each document, without a shuffle.

    Words are split on ASCII whitespace, and characters are code points. Also returns `doc_id` and:

    - `n_words`, `word_chars`, and `n_symbols` (the number of characters in `#*$%&|<>`);
    - `n_dup_lines`: non-blank lines that duplicate an earlier line;
    - `n_repeat_words`: words covered by any occurrence of a window that appears at least twice;
    - `base_failed`: whether the document has too few words or too many repeated words;
    - `line_coverage` and `ngram_coverage_<n>`: the fraction of characters in lines or n-grams
      that occurred earlier in the text.

    Returns one row per input row, including duplicates and rows with a null id. Null or blank text
    has counts and coverages of 0 and is not kept. Other input columns are ignored.
    """
    ngram_limits = dict(rules.max_ngram_coverage)
    names = [
        "doc_id",
        *_COUNT_COLUMNS,
        *_LINE_SIZE_COLUMNS,
        *(f"dup_chars_{n}" for n in ngram_limits),
    ]
    compute_metrics = partial(
        _compute_repetition_metrics,
        window=rules.window_words,
        lengths=list(ngram_limits),
        names=names,
    )
    metrics_df = select_id_and_text(docs).mapInArrow(
        compute_metrics, ", ".join(f"{name} bigint" for name in names)
    )

    base_failed = (col("n_words") < rules.min_words) | (
        100 * col("n_repeat_words") > rules.max_repeat_percent * col("n_words")
    )
    line_coverage = _safe_fraction("dup_line_chars", "line_chars")
    ngram_coverage = {
        n: _safe_fraction(f"dup_chars_{n}", "word_chars") for n in ngram_limits
    }
    coverage_checks = [
        line_coverage <= rules.max_line_coverage,
        *(ngram_coverage[n] <= ngram_limits[n] for n in ngram_limits),
    ]
    return metrics_df.select(
        "doc_id",
        *_COUNT_COLUMNS,
        base_failed.alias("base_failed"),
        (~base_failed & all_of(coverage_checks)).alias("kept"),
        line_coverage.alias("line_coverage"),
        *(
            coverage.alias(f"ngram_coverage_{n}")
            for n, coverage in ngram_coverage.items()
        ),
    )


def _safe_fraction(numerator_col: str, denominator_col: str) -> Column:
    return col(numerator_col) / greatest(denominator_col, lit(1))


def _compute_repetition_metrics(
    batches: Iterable[pa.RecordBatch], window: int, lengths: list[int], names: list[str]
) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches):
        words = split_words(block["text"], NOT_WHITE_SPACE)
        word_lengths = pc.utf8_length(words.distinct).to_numpy()[words.codes]
        data, byte_offsets = utf8_bytes(block["text"])
        columns = {
            "doc_id": block["doc_id"],
            "n_words": np.diff(words.bounds),
            "word_chars": row_sums(word_lengths, words.bounds),
            "n_symbols": row_sums(_SYMBOLS.take(data), byte_offsets),
            **_compute_line_metrics(block["text"]),
        }
        for n, starts, is_first in _find_repeated_ngrams(words, {window, *lengths}):
            coverage_mask = _build_coverage_mask(
                starts[~is_first], n, len(word_lengths)
            )
            columns[f"dup_chars_{n}"] = row_sums(
                word_lengths * coverage_mask, words.bounds
            )
            if n == window:
                columns["n_repeat_words"] = row_sums(
                    _build_coverage_mask(starts, n, len(word_lengths)), words.bounds
                )
        yield pa.record_batch([columns[name] for name in names], names)


def _find_repeated_ngrams(
    words: TokenizedTexts, lengths: set[int]
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (n, start positions, first-occurrence mask) for n-grams repeated within a text."""
    word_hashes = mix_hash64(np.arange(len(words.distinct)))[words.codes]
    text_indices = offsets_to_row_indices(words.bounds)
    starts = np.arange(len(text_indices))
    remaining_words = words.bounds[text_indices + 1] - starts
    # Seed the hash per text so that n-grams do not match across texts.
    hashes = mix_hash64(-1 - text_indices)
    for n in range(1, max(lengths) + 1):
        in_bounds = remaining_words[starts] >= n
        starts = starts[in_bounds]
        hashes = hashes[in_bounds] * HASH_BASE + word_hashes[starts + n - 1]
        if n in lengths:
            is_repeated, is_first = _flag_duplicates(hashes)
            starts = starts[is_repeated]
            hashes = hashes[is_repeated]
            yield n, starts, is_first[is_repeated]


def _flag_duplicates(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return masks marking keys that occur more than once and each key's first occurrence."""
    order = np.argsort(keys)
    run_offsets = find_run_offsets(keys[order])
    run_lengths = np.diff(run_offsets)
    is_repeated, is_first = np.zeros((2, len(keys)), bool)
    is_repeated[order[np.repeat(run_lengths > 1, run_lengths)]] = True
    is_first[np.minimum.reduceat(order, run_offsets[:-1])] = True
    return is_repeated, is_first


def _build_coverage_mask(
    starts: np.ndarray, ngram_length: int, n_words: int
) -> np.ndarray:
    mask = np.zeros(n_words, bool)
    for offset in range(ngram_length):
        mask[starts + offset] = True
    return mask


def _compute_line_metrics(texts: pa.Array) -> dict[str, np.ndarray]:
    lines_by_text = pc.split_pattern(texts, "\n")
    offsets = lines_by_text.offsets.to_numpy()
    lines = lines_by_text.flatten()
    has_word = pc.binary_length(pc.ascii_ltrim(lines, _WHITE_SPACE)).to_numpy() > 0
    line_lengths = pc.utf8_length(lines).to_numpy() * has_word
    _, is_first = _flag_duplicates(
        offsets_to_row_indices(offsets) << 32
        | lines.dictionary_encode().indices.to_numpy()
    )
    return {
        "n_dup_lines": row_sums(has_word & ~is_first, offsets),
        "line_chars": row_sums(line_lengths, offsets),
        "dup_line_chars": row_sums(line_lengths * ~is_first, offsets),
    }
