"""Build word shingle sets, with a lossless prefilter for sets that cannot match any other."""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from funnelhouse.llm.arrays import (
    HASH_BASE,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
    find_run_offsets,
    mix_hash64,
    to_list_array,
)
from funnelhouse.llm.corpus import (
    select_id_and_text,
    materialize_and_free_shuffles,
    total_text_bytes,
)
from funnelhouse.llm.shards import (
    SHUFFLE_BLOCK_SCHEMA,
    Channel,
    group_by_shard,
    deliver,
    shard_count,
    hash_to_shard,
    total_by_key,
)
from funnelhouse.llm.words import NOT_WHITE_SPACE, split_words, iter_text_blocks
from funnelhouse.operators.joins import broadcast_if_small, join_skewed

_SHINGLE_SET_SCHEMA = (
    "doc_id bigint, n_shingles bigint, digest binary, shingles array<bigint>"
)
_OWNERS = Channel(0, width=2)
_PRIVATE_COUNTS = Channel(1, width=2)
_MULTIPLE_OWNERS = 0
_PREFILTER_BYTES_PER_SHARD = 12 << 20
# The prefilter samples this multiple of the fraction of shingles it must prove private.
_PREFILTER_MARGIN = 4


def build_shingle_sets(
    docs: DataFrame, shingle_words: int, min_percent: int
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles`, set `digest` and sorted 64-bit `shingles`.

    A shingle is private if it occurs in only one distinct text. A set whose shared shingles make up
    less than `min_percent` of it cannot match another set, so its `shingles` are null. This prunes
    most sets and needs only a hash-based sample of the shingles. Unsampled shingles count as
    shared, so the prefilter can produce false positives but no false negatives.
    """
    texts_df = select_id_and_text(docs).withColumn("owner", xxhash64("text"))
    sample_percent = min(100, _PREFILTER_MARGIN * max(100 - min_percent, 1))
    sample_bytes = total_text_bytes(texts_df) * sample_percent // 100
    shards = shard_count(docs.sparkSession, sample_bytes, _PREFILTER_BYTES_PER_SHARD)

    emit_owners = partial(
        _emit_shingle_owners,
        shingle_words=shingle_words,
        percent=sample_percent,
        shards=shards,
    )
    owner_blocks_df = deliver(
        texts_df.mapInArrow(emit_owners, SHUFFLE_BLOCK_SCHEMA), shards
    )
    count_blocks_df = owner_blocks_df.mapInArrow(
        partial(_count_exclusive_shingles, shards=shards), SHUFFLE_BLOCK_SCHEMA
    )
    private_counts_df = materialize_and_free_shuffles(
        total_by_key(count_blocks_df, _PRIVATE_COUNTS, shards, ["owner", "n_private"])
    )

    build_batches = partial(
        _build_shingle_set_batches, shingle_words=shingle_words, min_percent=min_percent
    )
    texts_with_counts_df = join_skewed(
        texts_df, broadcast_if_small(private_counts_df), ["owner"], "left"
    )
    return texts_with_counts_df.fillna(0, ["n_private"]).mapInArrow(
        build_batches, _SHINGLE_SET_SCHEMA
    )


def _hash_shingles(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes as a ragged array (values, offsets)."""
    words = split_words(pc.ascii_lower(texts), NOT_WHITE_SPACE)
    distinct_words = words.distinct.view(pa.binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, distinct_words), np.uint64)

    # Zero-pad each text so that one shorter than `shingle_words` still yields a single shingle.
    n_words = np.diff(words.bounds)
    padded_offsets = lengths_to_offsets(n_words + shingle_words)
    padded = np.zeros(padded_offsets[-1] + shingle_words, np.uint64)
    padded[concat_ranges(padded_offsets[:-1], n_words)] = word_hashes[words.codes]
    rolling_hashes = np.zeros(padded_offsets[-1], np.uint64)
    for step in range(shingle_words):
        rolling_hashes = (
            rolling_hashes * HASH_BASE + padded[step : step + len(rolling_hashes)]
        )
    n_shingles = np.maximum(n_words - shingle_words + 1, n_words > 0)
    hashes = mix_hash64(
        rolling_hashes[concat_ranges(padded_offsets[:-1], n_shingles)]
    ).view(np.int64)
    offsets = lengths_to_offsets(n_shingles)

    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    is_first = np.zeros(len(hashes) + 1, bool)
    is_first[find_run_offsets(hashes)] = is_first[offsets] = True
    return hashes[is_first[:-1]], lengths_to_offsets(row_sums(is_first[:-1], offsets))


def _resolve_shingle_owners(
    shingles: np.ndarray, owners: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each distinct shingle with its owner, or `_MULTIPLE_OWNERS` if it is shared."""
    order = np.argsort(shingles)
    shingles, owners = shingles[order], owners[order]
    run_starts = find_run_offsets(shingles)[:-1]
    has_owner_conflict = (shingles[1:] == shingles[:-1]) & (owners[1:] != owners[:-1])
    resolved_owners = owners[run_starts]
    resolved_owners[
        np.searchsorted(run_starts, np.flatnonzero(has_owner_conflict), "right") - 1
    ] = _MULTIPLE_OWNERS
    return shingles[run_starts], resolved_owners


def _emit_shingle_owners(
    batches: Iterable[pa.RecordBatch], shingle_words: int, percent: int, shards: int
) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches):
        shingles, offsets = _hash_shingles(block["text"], shingle_words)
        is_sampled = (shingles & 0xFF) < 256 * percent // 100
        owners = np.repeat(block["owner"].to_numpy(), row_sums(is_sampled, offsets))
        shingles, owners = _resolve_shingle_owners(shingles[is_sampled], owners)
        # Sort by owner to improve shuffle compression.
        order = np.argsort(owners)
        yield _OWNERS.send(
            hash_to_shard(shingles[order], shards), shingles[order], owners[order]
        )


def _count_exclusive_shingles(
    batches: Iterable[pa.RecordBatch], shards: int
) -> Iterator[pa.RecordBatch]:
    for shard_batches in group_by_shard(batches):
        _, owners = _OWNERS.fold(shard_batches, _resolve_shingle_owners)
        owners, counts = np.unique(
            owners[owners != _MULTIPLE_OWNERS], return_counts=True
        )
        yield _PRIVATE_COUNTS.send(hash_to_shard(owners, shards), owners, counts)


def _build_shingle_set_batches(
    batches: Iterable[pa.RecordBatch], shingle_words: int, min_percent: int
) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches):
        shingles, offsets = _hash_shingles(block["text"], shingle_words)
        sizes = np.diff(offsets)
        is_candidate = (
            100 * (sizes - block["n_private"].to_numpy()) >= min_percent * sizes
        )
        digests = [
            xxhash.xxh3_128_digest(shingles[start:end])
            for start, end in pairwise(offsets.tolist())
        ]
        candidate_indices = pa.array(np.arange(len(sizes)), mask=~is_candidate)
        yield pa.record_batch(
            {
                "doc_id": block["doc_id"],
                "n_shingles": sizes,
                "digest": digests,
                "shingles": to_list_array(shingles, offsets).take(candidate_indices),
            }
        )
