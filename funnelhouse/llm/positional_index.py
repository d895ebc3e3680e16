"""A positional inverted index for exact phrase and proximity search over a corpus.

The index is partitioned by document. Each segment covers a few megabytes of text and stores a
sorted list of positions per term. Frequent terms therefore cause no skew, and postings are never
shuffled during indexing or search.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    pmod,
    posexplode,
    xxhash64,
)

from funnelhouse.llm.arrays import (
    lengths_to_offsets,
    compress,
    decompress,
    split_by_weight,
    concat_ranges,
    offsets_to_row_indices,
    to_list_array,
)
from funnelhouse.llm.corpus import (
    select_id_and_text,
    broadcast_with_code,
    materialize_and_free_shuffles,
    total_text_bytes,
)
from funnelhouse.llm.words import (
    TokenizedTexts,
    byte_classes,
    split_words,
    iter_text_blocks,
)
from funnelhouse.operators.merging import union_all

_WORD_BYTES = byte_classes(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]")
_SEGMENT_SCHEMA = (
    "doc_ids array<bigint>, n_words array<bigint>, "
    "terms array<string>, frequencies array<bigint>, position_gaps binary"
)
_MATCH_SCHEMA = (
    "segment bigint, slot bigint, doc_id bigint, item_id string, "
    "start bigint, end bigint, is_exact boolean"
)
_CANDIDATE_BATCH_SIZE = 1 << 20


def build_index(docs: DataFrame) -> DataFrame:
    """Build the index with one row per segment. Materialise the result before searching it.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Each row,
    including duplicates and null ids, is indexed as a separate document, keyed by `segment` and
    `slot` within the segment. Null texts have no words. Other columns are ignored.
    """
    segments = select_id_and_text(docs).mapInArrow(_build_segments, _SEGMENT_SCHEMA)
    return segments.withColumn("segment", monotonically_increasing_id())


def get_indexed_documents(index: DataFrame) -> DataFrame:
    """Return `segment`, `slot`, `doc_id` and `n_words` for each indexed document."""
    slots = posexplode(arrays_zip("doc_ids", "n_words")).alias("slot", "document")
    return index.select("segment", slots).selectExpr(
        "segment",
        "bigint(slot) AS slot",
        "document.doc_ids AS doc_id",
        "document.n_words",
    )


def search_index(
    index: DataFrame,
    items: DataFrame,
    window: int = 13,
    slop: int = 0,
    block_bytes: int = 8 << 20,
) -> DataFrame:
    """Search the index for each sliding window of `window` words in `items` (`item_id`, `text`).

    Shorter items form a single window, and items without words match nothing. A window also
    matches if its words occur in order with at most `slop` intervening words in total.

    Overlapping matches are merged into spans: `segment`, `slot`, `doc_id`, `item_id` as a string,
    word positions `start` and `end` (exclusive), and `is_exact`. Returned spans may still overlap.

    Items are broadcast in blocks of about `block_bytes`, with one index scan per block.
    """
    text = coalesce(make_valid_utf8(col("text").cast("string")), lit(""))
    items = materialize_and_free_shuffles(
        items.select(col("item_id").cast("string"), text.alias("text")).distinct()
    )
    n_blocks = max(1, math.ceil(total_text_bytes(items) / block_bytes))
    block_matches = []
    for block_id in range(n_blocks):
        block = items.filter(
            pmod(xxhash64("item_id", "text"), lit(n_blocks)) == block_id
        )
        windows = broadcast_with_code(
            index.sparkSession, _QueryWindows(block.toArrow(), window)
        )
        block_matches.append(
            materialize_and_free_shuffles(
                index.mapInArrow(
                    partial(_search_segments, shared=windows, slop=slop), _MATCH_SCHEMA
                )
            )
        )
        windows.destroy()
    return union_all(block_matches)


def _words(texts: pa.Array) -> TokenizedTexts:
    return split_words(pc.ascii_lower(texts), _WORD_BYTES)


def _build_segments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches):
        words = _words(block["text"])
        postings = np.sort(
            words.codes.astype(np.int64) << 32 | np.arange(len(words.codes))
        )
        array_columns = {
            "doc_ids": block["doc_id"],
            "n_words": np.diff(words.bounds),
            "terms": words.distinct,
            "frequencies": np.bincount(words.codes),
        }
        row = {
            name: to_list_array(values, np.array([0, len(values)]))
            for name, values in array_columns.items()
        }
        gaps = np.diff(postings & 0xFFFFFFFF, prepend=0)
        yield pa.record_batch({**row, "position_gaps": [compress(gaps)]})


class _QueryWindows:
    """Sliding windows over query items, each with an `item` index, `first` word offset and `length`."""

    def __init__(self, items: pa.Table, window: int):
        self.item_ids = items["item_id"].combine_chunks()
        self.words = _words(items["text"].combine_chunks())
        n_words = np.diff(self.words.bounds)
        n_windows = np.maximum(n_words - window + 1, n_words > 0)
        self.item = offsets_to_row_indices(lengths_to_offsets(n_windows))
        self.first = concat_ranges(self.words.bounds[:-1], n_windows)
        self.length = np.minimum(n_words, window)[self.item]


class _IndexSegment:
    """A decompressed, searchable segment. Each posting is packed as `term_id << 32 | position`."""

    def __init__(self, row: pa.RecordBatch):
        self.number = row["segment"][0].as_py()
        self.doc_ids = row["doc_ids"].flatten()
        self.terms = row["terms"].flatten()
        self.doc_bounds = lengths_to_offsets(row["n_words"].flatten().to_numpy())
        self.frequencies = row["frequencies"].flatten().to_numpy()
        self._term_bounds = lengths_to_offsets(self.frequencies)
        self._positions = np.cumsum(decompress(row["position_gaps"][0].as_py()))
        postings = offsets_to_row_indices(self._term_bounds) << 32 | self._positions
        self._postings = np.append(postings, len(self.terms) << 32)

    def positions(self, term_ids: np.ndarray) -> np.ndarray:
        """Return the concatenated position lists of the given terms."""
        return self._positions[
            concat_ranges(self._term_bounds[term_ids], self.frequencies[term_ids])
        ]

    def next_position(
        self, term_ids: np.ndarray, min_positions: np.ndarray
    ) -> np.ndarray:
        """Return each term's first position >= `min_positions`, or at least 2**32 if there is none."""
        term_prefixes = term_ids << 32
        return (
            self._postings[
                np.searchsorted(self._postings, term_prefixes + min_positions)
            ]
            - term_prefixes
        )


def _search_segments(
    batches: Iterable[pa.RecordBatch], shared: Broadcast, slop: int
) -> Iterator[pa.RecordBatch]:
    windows = shared.value
    for segment in (
        _IndexSegment(batch[i : i + 1]) for batch in batches for i in range(len(batch))
    ):
        term_lookup = pc.index_in(windows.words.distinct, segment.terms).fill_null(-1)
        term_ids = term_lookup.to_numpy().astype(np.int64)[windows.words.codes]
        missing_cumsum = lengths_to_offsets(term_ids < 0)
        has_all_terms = (
            missing_cumsum[windows.first + windows.length]
            == missing_cumsum[windows.first]
        )
        for length in np.unique(windows.length[has_all_terms]):
            window_indices = np.flatnonzero(has_all_terms & (windows.length == length))
            for batch_slice in split_by_weight(
                windows.length[window_indices], _CANDIDATE_BATCH_SIZE
            ):
                batch_indices = window_indices[batch_slice]
                phrases = term_ids[
                    windows.first[batch_indices, None] + np.arange(length)
                ]
                for rows, starts, ends in _find_phrase_occurrences(
                    segment, phrases, slop
                ):
                    item_indices = windows.item[batch_indices[rows]]
                    yield _merge_overlapping_matches(
                        segment,
                        windows,
                        item_indices,
                        starts,
                        ends,
                        ends - starts == length,
                    )


def _find_phrase_occurrences(
    segment: _IndexSegment, phrases: np.ndarray, slop: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the row indices, starts and ends of all matches of `phrases`, a matrix of term ids.

    Candidate starts are the positions of a phrase's rarest term minus its offset in the phrase.
    They are intersected with the other terms' shifted position lists in ascending frequency order.
    """
    frequency_order = np.argsort(segment.frequencies[phrases], axis=1)
    rarest_terms = phrases[np.arange(len(phrases)), frequency_order[:, 0]]
    n_candidates = segment.frequencies[rarest_terms] * (slop + 1)
    for batch_slice in split_by_weight(n_candidates, _CANDIDATE_BATCH_SIZE):
        rows = np.repeat(
            np.arange(batch_slice.start, batch_slice.stop), n_candidates[batch_slice]
        )
        anchors = np.subtract.outer(
            segment.positions(rarest_terms[batch_slice]), np.arange(slop + 1)
        ).ravel()
        starts = anchors - frequency_order[rows, 0]
        rows = rows[starts >= 0]
        starts = starts[starts >= 0]
        for offsets in frequency_order.T[1:]:
            expected = starts + offsets[rows]
            within_slop = (
                segment.next_position(phrases[rows, offsets[rows]], expected)
                <= expected + slop
            )
            rows = rows[within_slop]
            starts = starts[within_slop]

        # Terms can each be within `slop` of their expected position and still be out of order.
        ends = starts
        for offset, term_ids in enumerate(phrases.T):
            ends = segment.next_position(term_ids[rows], ends) + 1
            in_order = ends - starts <= offset + 1 + (slop if offset else 0)
            rows = rows[in_order]
            starts = starts[in_order]
            ends = ends[in_order]
        within_doc = (
            ends
            <= segment.doc_bounds[np.searchsorted(segment.doc_bounds, starts, "right")]
        )
        if within_doc.any():
            yield rows[within_doc], starts[within_doc], ends[within_doc]


def _merge_overlapping_matches(
    segment: _IndexSegment,
    windows: _QueryWindows,
    item_indices: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    is_exact: np.ndarray,
) -> pa.RecordBatch:
    """Merge overlapping matches per item, keeping exact and inexact matches separate."""
    group_key = (item_indices << 1 | is_exact) << 32
    order = np.argsort(group_key | starts)
    starts = (group_key | starts)[order]
    running_max_end = np.maximum.accumulate((group_key | ends)[order])
    is_span_start = np.append(True, starts[1:] >= running_max_end[:-1])
    starts = starts[is_span_start] & 0xFFFFFFFF
    ends = running_max_end[np.roll(is_span_start, -1)] & 0xFFFFFFFF
    slots = np.searchsorted(segment.doc_bounds, starts, "right") - 1
    return pa.record_batch(
        {
            "segment": np.full(len(slots), segment.number),
            "slot": slots,
            "doc_id": segment.doc_ids.take(slots),
            "item_id": windows.item_ids.take(item_indices[order[is_span_start]]),
            "start": starts - segment.doc_bounds[slots],
            "end": ends - segment.doc_bounds[slots],
            "is_exact": is_exact[order[is_span_start]],
        }
    )
