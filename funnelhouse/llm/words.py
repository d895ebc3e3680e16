"""Vectorized tokenization of text columns within a task, with no Python loop over the words."""

import re
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from funnelhouse.llm.arrays import (
    lengths_to_offsets,
    from_list_array,
    split_by_weight,
    row_sums,
    to_list_array,
)

# Bytes of text a task processes at a time. A single longer text is processed whole.
BLOCK_BYTES = 2 << 20


def byte_classes(*patterns: bytes) -> np.ndarray:
    """Map each byte value to the 1-based index of its first matching pattern, or 0 if none match."""
    classes = np.zeros(256, np.uint8)
    for class_id, pattern in reversed(list(enumerate(patterns, start=1))):
        classes[
            [match.start() for match in re.finditer(pattern, bytes(range(256)))]
        ] = class_id
    return classes


NOT_WHITE_SPACE = byte_classes(rb"[^\x20\x09-\x0D]")


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words: text `i` is `distinct[codes[bounds[i] : bounds[i + 1]]]`."""

    distinct: pa.StringArray
    codes: np.ndarray
    bounds: np.ndarray


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into blocks with about `block_bytes` in the `text` column."""
    for batch in batches:
        for rows in split_by_weight(
            pc.binary_length(batch["text"]).to_numpy(), block_bytes
        ):
            yield batch[rows]


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte buffer and text offsets of a column, which must not contain nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def to_strings(data: np.ndarray, offsets: np.ndarray) -> pa.StringArray:
    """Build a string array from bytes and offsets; the inverse of `utf8_bytes`."""
    offsets_buffer = pa.py_buffer(pa.array(offsets, pa.int32()).to_numpy())
    return pa.StringArray.from_buffers(
        len(offsets) - 1, offsets_buffer, pa.py_buffer(data)
    )


def split_words(texts: pa.Array, classes: np.ndarray) -> TokenizedTexts:
    """Split texts into words, one per run of same-class bytes, dropping bytes of class 0."""
    data, offsets = utf8_bytes(texts)
    class_ids = classes.take(data)
    in_word = class_ids != 0
    is_start = _with_text_starts(class_ids[1:] != class_ids[:-1], offsets) & in_word
    return _words(
        data[in_word],
        np.flatnonzero(is_start[in_word]),
        lengths_to_offsets(row_sums(is_start, offsets)),
    )


def split_at_boundaries(
    texts: pa.Array, find_boundaries: Callable[[np.ndarray], np.ndarray]
) -> TokenizedTexts:
    """Split texts into words without dropping any bytes.

    `find_boundaries` returns a mask of word starts, covering every byte except the first.
    """
    data, offsets = utf8_bytes(texts)
    word_starts = np.flatnonzero(_with_text_starts(find_boundaries(data), offsets))
    return _words(data, word_starts, np.searchsorted(word_starts, offsets))


def _with_text_starts(is_boundary: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    is_start = np.concatenate([[True], is_boundary, [True]])
    is_start[offsets] = True
    return is_start[: offsets[-1]]


def _words(
    data: np.ndarray, word_starts: np.ndarray, text_offsets: np.ndarray
) -> TokenizedTexts:
    encoded = to_strings(data, np.append(word_starts, len(data))).dictionary_encode()
    return TokenizedTexts(encoded.dictionary, encoded.indices.to_numpy(), text_offsets)


class WordEncodingCache:
    """Encodes texts to token ids word by word, caching each word's ids until the cache is full.

    Frequent words appear early, so a bounded cache avoids most of the encoding work.
    """

    def __init__(
        self,
        encode_words: Callable[[pa.Array], pa.ListArray],
        max_bytes: int = 24 << 20,
    ):
        self._encode_words = encode_words
        self._max_bytes = max_bytes
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, words: TokenizedTexts) -> pa.ListArray:
        """Return the token ids of each text."""
        codes = pc.index_in(self._words, words.distinct).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words.distinct), -1)
        cache_indices[codes[codes >= 0]] = np.flatnonzero(codes >= 0)
        new_words = words.distinct.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        encodings = pa.concat_arrays([self._ids, self._encode_words(new_words)])
        if self._words.nbytes + self._ids.nbytes < self._max_bytes:
            self._words, self._ids = (
                pa.concat_arrays([self._words, new_words]),
                encodings,
            )
        ids, word_offsets = from_list_array(
            encodings.take(cache_indices).take(words.codes)
        )
        return to_list_array(ids, word_offsets[words.bounds])
