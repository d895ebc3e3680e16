"""NumPy helpers for ragged arrays, where row `i` is `values[offsets[i] : offsets[i + 1]]`."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard

# An odd multiplier with well-distributed bits: 2**64 divided by the golden ratio.
HASH_BASE = np.uint64(0x9E3779B97F4A7C15)
# Sentinel in a uint16 array for an outlier that is stored separately.
_UINT16_OVERFLOW_MARKER = 0xFFFF


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the offsets of consecutive rows with the given lengths."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integers or booleans in each row. Empty rows sum to 0."""
    sums = np.zeros(len(offsets) - 1, np.int64)
    is_nonempty = np.diff(offsets) > 0
    sums[is_nonempty] = np.add.reduceat(
        values, offsets[:-1][is_nonempty], dtype=np.int64
    )
    return sums


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def split_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield slices covering all items, each weighing less than `limit` excluding its last item."""
    for start, end in pairwise(
        find_run_offsets(lengths_to_offsets(weights)[:-1] // limit).tolist()
    ):
        yield slice(start, end)


def sum_by_key(keys: np.ndarray, *columns: np.ndarray) -> list[np.ndarray]:
    """Return the distinct keys in ascending order, followed by each column's per-key sums."""
    order = np.argsort(keys)
    offsets = find_run_offsets(keys[order])
    return [
        keys[order[offsets[:-1]]],
        *(row_sums(column[order], offsets) for column in columns),
    ]


def factorize_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return one input index per distinct key, in key order, and each input key's group id."""
    order = np.argsort(keys)
    offsets = find_run_offsets(keys[order])
    group_ids = np.empty(len(keys), np.int64)
    group_ids[order] = offsets_to_row_indices(offsets)
    return order[offsets[:-1]], group_ids


def find(sorted_keys: np.ndarray, lookup_keys: np.ndarray) -> np.ndarray:
    """Return the index of each lookup key in `sorted_keys`, or -1 if it is absent."""
    if not len(sorted_keys):
        return np.full(lookup_keys.shape, -1)
    indices = np.minimum(
        np.searchsorted(sorted_keys, lookup_keys), len(sorted_keys) - 1
    )
    return np.where(sorted_keys[indices] == lookup_keys, indices, -1)


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Hash integers to pseudorandom 64-bit values with a bijective mixing function."""
    mixed = values.astype(np.uint64) + HASH_BASE
    for _ in range(3):
        mixed *= HASH_BASE
        mixed ^= mixed >> np.uint64(32)
    return mixed


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Convert a ragged array to an Arrow list array."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_list_array(list_array: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of a numeric Arrow list array."""
    offsets = list_array.offsets.to_numpy().astype(np.int64)
    return list_array.flatten().to_numpy(), offsets - offsets[0]


def compress(values: np.ndarray) -> bytes:
    """Byte-shuffle and compress integers, so unused high-order bytes take almost no space."""
    return zstandard.compress(_to_byte_planes(values, "<i8"), 1)


def decompress(packed: bytes) -> np.ndarray:
    """Decompress the output of `compress`."""
    return _from_byte_planes(zstandard.decompress(packed), "<i8")


def compress_with_outliers(values: np.ndarray) -> bytes:
    """Compress integers like `compress`, but as uint16 with outliers stored separately."""
    is_outlier = (values < 0) | (values >= _UINT16_OVERFLOW_MARKER)
    uint16_block = zstandard.compress(
        _to_byte_planes(np.where(is_outlier, _UINT16_OVERFLOW_MARKER, values), "<u2"), 1
    )
    outlier_block = compress(values[is_outlier]) if is_outlier.any() else b""
    return len(uint16_block).to_bytes(4) + uint16_block + outlier_block


def decompress_mostly_small(packed: bytes) -> np.ndarray:
    """Decompress the output of `compress_with_outliers`."""
    end = 4 + int.from_bytes(packed[:4])
    values = _from_byte_planes(zstandard.decompress(packed[4:end]), "<u2").astype(
        np.int64
    )
    if end < len(packed):
        values[values == _UINT16_OVERFLOW_MARKER] = decompress(packed[end:])
    return values


def _to_byte_planes(values: np.ndarray, dtype: str) -> bytes:
    typed = np.ascontiguousarray(values, dtype)
    return typed.view(np.uint8).reshape(-1, typed.itemsize).T.copy().tobytes()


def _from_byte_planes(planes: bytes, dtype: str) -> np.ndarray:
    by_plane = np.frombuffer(planes, np.uint8).reshape(np.dtype(dtype).itemsize, -1)
    return np.column_stack(by_plane).ravel().view(dtype)
