"""A NumPy implementation of SentencePiece with a vectorised Viterbi search.

Words of equal length are batched into a matrix and processed one character position at a time.
The hashes of all substrings ending at that position are looked up in the sorted piece keys, and
a row-wise argmax selects each word's best final piece, which serves as the backpointer.

For a unigram model, the best path maximises the sum of piece scores. BPE scores are merge
priorities, so their sum is meaningless. Instead, a path is the BPE encoding if and only if no
merge would cross a boundary between adjacent pieces. Masking transitions that violate this rule
leaves a single path. Both model types therefore produce the same ids as the SentencePiece library,
unless the scores of two unigram paths are within its rounding error.
"""

import struct
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from funnelhouse.llm.arrays import (
    HASH_BASE,
    lengths_to_offsets,
    find,
    from_list_array,
    split_by_weight,
    concat_ranges,
    row_sums,
    find_run_offsets,
    mix_hash64,
    to_list_array,
)
from funnelhouse.llm.words import (
    TokenizedTexts,
    split_at_boundaries,
    to_strings,
    utf8_bytes,
)

_SPACE_MARK = "▁"
_NO_MERGE_RANK = np.iinfo(np.int32).max
_MAX_MATRIX_CELLS = 1 << 18
_UNKNOWN_PENALTY = 10
# The lowest code points encoded as one, two, three and four UTF-8 bytes.
_UTF8_LENGTH_THRESHOLDS = (0, 0x80, 0x800, 0x10000)

# Protobuf field numbers and enum values of the SentencePiece model file.
_PIECE, _TRAINER, _NORMALIZER = 1, 2, 3
_TEXT, _SCORE, _TYPE = 1, 2, 3
_MODEL_TYPE, _CHARACTER_MAP, _DUMMY_PREFIX, _SQUEEZE_SPACES = 3, 2, 3, 4
_NORMAL, _UNKNOWN, _CONTROL, _USER_DEFINED, _UNUSED, _BYTE = range(1, 7)
_UNIGRAM, _BPE = 1, 2


class PieceModel:
    """Encoder and decoder for a serialised SentencePiece unigram or BPE model.

    Raises `ValueError` for other model types, and for user-defined or unused pieces.
    """

    def __init__(self, model_file: bytes):
        fields = list(_iter_protobuf_fields(model_file))
        trainer_spec, normalizer_spec = (
            dict(_iter_protobuf_fields(dict(fields).get(spec_field, b"")))
            for spec_field in (_TRAINER, _NORMALIZER)
        )
        entries = [
            dict(_iter_protobuf_fields(value))
            for field_number, value in fields
            if field_number == _PIECE
        ]
        texts = [entry[_TEXT].decode() for entry in entries]
        types = [entry.get(_TYPE, _NORMAL) for entry in entries]
        scores = np.frombuffer(
            b"".join(entry.get(_SCORE, bytes(4)) for entry in entries), "<f4"
        )
        piece_to_id = {
            text: id_ for id_, text in enumerate(texts) if types[id_] == _NORMAL
        }
        model_type = trainer_spec.get(_MODEL_TYPE, _UNIGRAM)
        if model_type not in (_UNIGRAM, _BPE) or {_USER_DEFINED, _UNUSED} & set(types):
            raise ValueError(
                "only unigram and BPE models with ordinary pieces are supported"
            )

        self._adds_prefix = bool(normalizer_spec.get(_DUMMY_PREFIX, True))
        needs_normalizer = normalizer_spec.get(_CHARACTER_MAP) or normalizer_spec.get(
            _SQUEEZE_SPACES, True
        )
        self._normalizer = (
            SentencePieceProcessor(model_proto=model_file) if needs_normalizer else None
        )
        self._unknown = types.index(_UNKNOWN)
        self._byte_ids = np.flatnonzero(np.equal(types, _BYTE)).astype(np.int32)
        self._surfaces = pa.array(list(map(_decode_piece, texts, types)), pa.binary())
        self._merges = (
            _MergeHistories(piece_to_id, scores) if model_type == _BPE else None
        )
        self._scores = np.zeros_like(scores) if self._merges else scores.copy()
        self._scores[self._unknown] = (
            self._scores[list(piece_to_id.values())].min() - _UNKNOWN_PENALTY
        )
        self._index_pieces(piece_to_id)
        self._can_cut = _build_safe_split_table(
            piece_to_id, only_before_spaces=not len(self._byte_ids)
        )

    def _index_pieces(self, piece_to_id: dict[str, int]) -> None:
        keys = np.zeros(len(piece_to_id), np.uint64)
        code_points, offsets = _to_code_points(pa.array(list(piece_to_id)))
        for rows, char_indices in _batch_by_length(offsets):
            for column in mix_hash64(code_points[char_indices]).T:
                keys[rows] = keys[rows] * HASH_BASE + column
        order = np.argsort(keys)
        self._keys = keys[order]
        # The trailing -1 is the sentinel returned for lookup misses.
        self._key_ids = np.append(np.array(list(piece_to_id.values()))[order], -1)
        self._longest = max(map(len, piece_to_id))

    def words(self, texts: pa.Array) -> TokenizedTexts:
        """Apply the model's normalisation and split the texts at boundaries no piece can span."""
        if self._normalizer:
            texts = pa.array(
                map(self._normalizer.normalize, texts.to_pylist()), pa.string()
            )
        elif self._adds_prefix:
            texts = pc.if_else(
                pc.equal(texts, ""), texts, pc.utf8_replace_slice(texts, 0, 0, " ")
            )
        normalized = pc.replace_substring(texts, _SPACE_MARK, " ")
        return split_at_boundaries(
            normalized, lambda data: self._can_cut[data[:-1], data[1:]]
        )

    def encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode each word as a list of piece ids."""
        code_points, offsets = _to_code_points(
            pc.replace_substring(words, " ", _SPACE_MARK)
        )
        ids_by_end = np.empty(len(code_points), np.int32)
        for _, char_indices in _batch_by_length(offsets):
            ids_by_end[char_indices] = self._best_paths(code_points[char_indices])

        id_counts = (ids_by_end >= 0).astype(np.int64)
        unk_indices = np.flatnonzero(ids_by_end == self._unknown)
        if len(self._byte_ids):
            id_counts[unk_indices] = np.searchsorted(
                _UTF8_LENGTH_THRESHOLDS, code_points[unk_indices], "right"
            )
            fallback_bytes = (
                code_points[unk_indices].tobytes().decode("utf-32-le").encode()
            )
            ids = np.repeat(ids_by_end, id_counts)
            ids[ids == self._unknown] = self._byte_ids[
                np.frombuffer(fallback_bytes, np.uint8)
            ]
        else:
            # Without byte fallback, consecutive unknown characters collapse into a single id.
            id_counts[
                np.setdiff1d(unk_indices[1:][np.diff(unk_indices) == 1], offsets)
            ] = 0
            ids = np.repeat(ids_by_end, id_counts)
        return to_list_array(ids, lengths_to_offsets(row_sums(id_counts, offsets)))

    def _best_paths(self, words: np.ndarray) -> np.ndarray:
        """Run Viterbi on a code point matrix; return the piece id ending at each position, or -1."""
        n_words, length = words.shape
        rows = np.arange(n_words)
        char_hashes = mix_hash64(words)
        best_scores = np.zeros((n_words, length + 1), np.float32)
        last_piece = np.full((n_words, length + 1), self._unknown, np.int32)
        last_start = np.zeros((n_words, length + 1), np.int32)
        # Column k holds the rolling hash of the last k characters.
        hashes = np.zeros((n_words, min(length, self._longest) + 1), np.uint64)
        for end in range(1, length + 1):
            max_len = min(end, self._longest)
            starts = end - 1 - np.arange(max_len)
            hashes[:, 1 : max_len + 1] = (
                hashes[:, :max_len] * HASH_BASE + char_hashes[:, end - 1, None]
            )
            ids = self._key_ids[find(self._keys, hashes[:, 1 : max_len + 1])]
            ids[ids[:, 0] < 0, 0] = self._unknown
            is_valid = ids >= 0
            if self._merges:
                prev_ids = last_piece[:, starts]
                is_valid[ids >= 0] = self._merges.stay_apart(
                    prev_ids[is_valid], ids[is_valid]
                )
            path_scores = np.where(
                is_valid, best_scores[:, starts] + self._scores[ids], -np.inf
            )
            # Break ties in favour of the longest piece.
            best_index = max_len - 1 - path_scores[:, ::-1].argmax(axis=1)
            best_scores[:, end], last_piece[:, end] = (
                path_scores[rows, best_index],
                ids[rows, best_index],
            )
            last_start[:, end] = starts[best_index]

        path = np.full(words.shape, -1, np.int32)
        ends = np.full(n_words, length)
        while len(rows):
            path[rows, ends - 1] = last_piece[rows, ends]
            ends = last_start[rows, ends]
            rows, ends = rows[ends > 0], ends[ends > 0]
        return path

    def decode(self, id_lists: pa.ListArray) -> pa.BinaryArray:
        """Decode each list of ids to UTF-8 bytes, treating out-of-range ids as unknown."""
        ids, offsets = from_list_array(id_lists)
        ids = np.where((ids >= 0) & (ids < len(self._surfaces)), ids, self._unknown)
        data, piece_offsets = utf8_bytes(self._surfaces.take(ids))
        texts = to_strings(data, piece_offsets[offsets]).view(pa.binary())
        if not self._adds_prefix:
            return texts
        without_prefix = pc.binary_replace_slice(texts, 0, 1, "")
        return pc.if_else(pc.starts_with(texts, " "), without_prefix, texts)


class _MergeHistories:
    """The BPE merge sequence of each piece: the rank and the first and last symbols at each step."""

    _REMEMBERED_PAIRS = 1 << 20

    def __init__(self, piece_to_id: dict[str, int], scores: np.ndarray):
        ranks = np.unique(-scores, return_inverse=True)[1].tolist()
        piece_to_rank = {piece: ranks[id_] for piece, id_ in piece_to_id.items()}
        shape = len(scores), max(map(len, piece_to_id))
        self._ranks = np.full(shape, _NO_MERGE_RANK, np.int32)
        self._first, self._last = np.full((2, *shape), -1, np.int32)
        self._can_form = np.ones(len(scores), bool)
        merge_ranks = {}
        for piece, id_ in piece_to_id.items():
            for split in range(1, len(piece)):
                if piece[:split] in piece_to_id and piece[split:] in piece_to_id:
                    merge_ranks[
                        piece_to_id[piece[:split]] << 32 | piece_to_id[piece[split:]]
                    ] = piece_to_rank[piece]
            symbols = list(piece)
            for step in range(len(piece)):
                self._first[id_, step] = piece_to_id.get(symbols[0], -1)
                self._last[id_, step] = piece_to_id.get(symbols[-1], -1)
                candidate_ranks = [
                    piece_to_rank.get(a + b, _NO_MERGE_RANK)
                    for a, b in pairwise(symbols)
                ]
                if (
                    rank := min(candidate_ranks, default=_NO_MERGE_RANK)
                ) == _NO_MERGE_RANK:
                    break
                self._ranks[id_, step], pos = rank, candidate_ranks.index(rank)
                symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]
            self._can_form[id_] = len(symbols) == 1
        self._pairs = np.array(sorted(merge_ranks), np.int64)
        self._pair_ranks = np.array(
            [*(merge_ranks[pair] for pair in sorted(merge_ranks)), _NO_MERGE_RANK]
        )
        self._remembered = None

    def stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether BPE encodes each pair's concatenated text as exactly those two pieces."""
        if self._remembered is None:
            self._remembered = np.full(self._REMEMBERED_PAIRS, -1)
        pairs = left.astype(np.int64) << 32 | right
        slots = (mix_hash64(pairs) % self._REMEMBERED_PAIRS).view(np.int64)
        # Each cache entry packs the pair into the high bits and the result into the lowest bit.
        entries = self._remembered[slots]
        if (cache_miss := entries >> 1 != pairs).any():
            new_pairs, inverse = np.unique(pairs[cache_miss], return_inverse=True)
            entries[cache_miss] = (
                new_pairs << 1 | self._replay(new_pairs >> 32, new_pairs & 0xFFFFFFFF)
            )[inverse]
            self._remembered[slots[cache_miss]] = entries[cache_miss]
        return entries & 1 == 1

    def _replay(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Replay both pieces' merges in rank order and check that no merge crosses their boundary."""
        is_separate = self._can_form[right]
        rows = np.flatnonzero(is_separate)
        left_step, right_step = np.zeros((2, len(left)), np.int64)
        while len(rows):
            left_index = (left[rows], left_step[rows])
            right_index = (right[rows], right_step[rows])
            boundary_pair = (
                self._last[left_index].astype(np.int64) << 32 | self._first[right_index]
            )
            boundary_rank = self._pair_ranks[find(self._pairs, boundary_pair)]
            left_rank = self._ranks[left_index]
            right_rank = self._ranks[right_index]
            # Break rank ties in favour of the leftmost merge.
            is_separate[rows] = (boundary_rank >= left_rank) | (
                boundary_rank > right_rank
            )
            left_step[rows] += left_rank <= right_rank
            right_step[rows] += left_rank > right_rank
            rows = rows[
                is_separate[rows] & (np.minimum(left_rank, right_rank) < _NO_MERGE_RANK)
            ]
        return is_separate


def _build_safe_split_table(
    pieces: Iterable[str], only_before_spaces: bool
) -> np.ndarray:
    """Build a lookup table of the byte pairs that span a character boundary and occur in no piece.

    A model without byte fallback also merges unknown characters, so it can only split before spaces.
    """
    second_byte = np.arange(256)
    is_boundary = (
        second_byte == ord(" ") if only_before_spaces else second_byte & 0xC0 != 0x80
    )
    can_split = np.tile(is_boundary, (256, 1))
    for piece in pieces:
        for pair in pairwise(piece.replace(_SPACE_MARK, " ").encode()):
            can_split[pair] = False
    return can_split


def _to_code_points(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    utf32_bytes = utf8_bytes(words)[0].tobytes().decode().encode("utf-32-le")
    return np.frombuffer(utf32_bytes, "<u4"), lengths_to_offsets(
        pc.utf8_length(words).to_numpy()
    )


def _batch_by_length(offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of equal-length rows as row indices and a matrix of their value indices."""
    order = np.argsort(np.diff(offsets))
    lengths = np.diff(offsets)[order]
    run_offsets = find_run_offsets(lengths)
    for start, end in pairwise(run_offsets):
        for batch_slice in split_by_weight(lengths[start:end], _MAX_MATRIX_CELLS):
            rows = order[start:end][batch_slice]
            yield rows, concat_ranges(
                offsets[rows], lengths[start:end][batch_slice]
            ).reshape(len(rows), -1)


def _decode_piece(piece: str, piece_type: int) -> bytes:
    if piece_type == _BYTE:
        return bytes([int(piece[1:-1], 16)])
    surface = {_UNKNOWN: " ⁇ ", _CONTROL: ""}.get(piece_type, piece)
    return surface.replace(_SPACE_MARK, " ").encode()


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the number and value of each field in a serialised protobuf message."""
    offset = 0

    def read_varint() -> int:
        nonlocal offset
        value = shift = 0
        while True:
            byte, offset = message[offset], offset + 1
            value, shift = value | (byte & 0x7F) << shift, shift + 7
            if byte < 0x80:
                return value

    while offset < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            size = (
                read_varint()
                if wire_type == 2
                else struct.calcsize("d" if wire_type == 1 else "f")
            )
            offset += size
            yield field_number, message[offset - size : offset]
