"""A trigram language model with interpolated modified Kneser-Ney smoothing (Chen and Goodman 1998).

    p3(w | u v) = (c(u v w) - D3) / c(u v .) + backoff(u v) * p2(w | v)
    p2(w | v)   = (a(v w) - D2) / a(v .)     + backoff(v)   * p1(w)
    p1(w)       = (a(w) - D1) / a(.)         + backoff()    / (vocabulary size + 1)

Here `c` is the occurrence count and `a` is the continuation count (the number of distinct preceding
tokens). Each order has three discounts, for counts of 1, 2 and 3+, and a backoff weight is the
discounted probability mass. Out-of-vocabulary (OOV) tokens share one extra vocabulary entry, whose
probability is split across token shapes in proportion to each shape's share of the vocabulary.

No token, bigram or trigram is pruned, so the model grows with the training corpus. Trigrams are
sharded by their middle token. To avoid skew, trigrams with a frequent middle token are sharded by
(u, v) instead, and that token's statistics are broadcast. A text's probability is the product of

    p1(v)  *  p2(v | u) / p1(v)  *  p3(w | u v) / p2(w | v)

over its trigrams. For a rare `u` the second factor is applied at the previous trigram, where `u` is
the middle token. Scoring a token therefore takes a single request to a single shard.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    get,
    lit,
    nullif,
    sequence,
)

from funnelhouse.llm.arrays import (
    lengths_to_offsets,
    find,
    factorize_keys,
    row_sums,
    find_run_offsets,
)
from funnelhouse.llm.corpus import (
    select_id_and_text,
    broadcast_with_code,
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
from funnelhouse.llm.trigrams import (
    BEGIN,
    FREQUENT_IDS,
    MAX_FREQUENT,
    SHAPE_BITS,
    SHAPES,
    hash_ngram,
    classify_token_shapes,
    tokenize,
    extract_trigrams,
)
from funnelhouse.llm.words import iter_text_blocks
from funnelhouse.operators.merging import union_all
from funnelhouse.sources.scratch import create_scratch_dir, scratch_scope

# Costs are fixed-point integers in this unit, so their sums don't depend on summation order.
_NATS_PER_UNIT = 2.0**-16
_TRAINING_BYTES_PER_SHARD = 5 << 20
_TOKENS_PER_TASK, _LOAD_SAMPLE = 16_000_000, 0.01
# Process shards in this many waves, so that only one wave's shuffle data is on disk at a time.
_TASK_WAVES = 2
# Ids that differ only in this many low bits go to the same tasks, and so share shuffle blocks.
_NEIGHBOUR_BITS = 10

_COUNTS_CHANNEL = Channel(0, width=4, compressed=True)  # u, v, w, c(u v w)
_BIGRAMS_CHANNEL = Channel(1, width=3, compressed=True)  # a frequent u, v, a(u v)
_TRIGRAMS_CHANNEL = Channel(
    2, width=6, compressed=True
)  # u, v, w, c(u v w), a(v w), a(w) of a rare w
_REQUESTS_CHANNEL = Channel(3, width=4, compressed=True)  # doc_id, u, v, w
_REPLIES_CHANNEL = Channel(4, width=3, compressed=True)  # doc_id, token count, cost
_STATISTICS_CHANNEL = Channel(
    5, width=2, compressed=True
)  # flat index into the matrix below, value

# Row indices of the statistics matrix. Columns are indexed by frequent token id, count and shape
# for the three groups below, respectively.
_CONTEXT_TOTAL = 0
_FOLLOWERS = slice(1, 4)
_PREDECESSORS = 4
_RARE_UNIGRAM_COUNTS = 5
_BIGRAM_COUNTS = 6
_TRIGRAM_COUNTS = 7
_RARE_SHAPES = 8
_MATRIX_SHAPE = _RARE_SHAPES + 1, FREQUENT_IDS


@dataclass(frozen=True)
class LanguageModel:
    """Materialized blocks of n-gram `counts`, plus the broadcast `frequent` tokens and `summary`."""

    counts: DataFrame
    shards: int
    frequent: Broadcast
    summary: Broadcast


def train_model(
    training_docs: DataFrame, frequent_tokens: int = MAX_FREQUENT
) -> LanguageModel:
    """Train a model by counting all tokens and n-grams. An empty corpus gives a uniform model.

    `frequent_tokens` caps the number of broadcast tokens. It affects sharding, but not scores.
    """
    if frequent_tokens > MAX_FREQUENT:
        raise ValueError(f"at most {MAX_FREQUENT} tokens can be broadcast")
    spark = training_docs.sparkSession
    scratch_dir = create_scratch_dir(spark)
    with scratch_scope():
        texts = materialize_and_free_shuffles(select_id_and_text(training_docs))
        top_tokens = _get_most_frequent_tokens(texts, frequent_tokens)
        frequent = broadcast_with_code(spark, top_tokens)
        shards = shard_count(spark, total_text_bytes(texts), _TRAINING_BYTES_PER_SHARD)
        partial_counts = texts.mapInArrow(
            partial(_count_trigrams, frequent=frequent, shards=shards),
            SHUFFLE_BLOCK_SCHEMA,
        )
        merged_counts = deliver(partial_counts, shards).mapInArrow(
            partial(_merge_ngram_counts, shards=shards), SHUFFLE_BLOCK_SCHEMA
        )
        blocks = materialize_and_free_shuffles(merged_counts, f"{scratch_dir}/counts")

    is_statistic = col("channel") == _STATISTICS_CHANNEL.number
    cells = total_by_key(
        blocks.filter(is_statistic), _STATISTICS_CHANNEL, shards, ["at", "n"]
    ).toArrow()
    statistics = np.zeros(_MATRIX_SHAPE, np.int64)
    statistics.flat[cells["at"].to_numpy()] = cells["n"].to_numpy()
    summary = broadcast_with_code(spark, _ModelSummary(statistics, top_tokens))
    return LanguageModel(blocks.filter(~is_statistic), shards, frequent, summary)


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `n_tokens` (including the end token) and `cross_entropy` (nats per token) by `doc_id`.

    Rows with the same id are scored as one document, as are all rows with a null id. A null or
    empty text consists of just the end token. Other columns are ignored.

    A shard whose load is too high for one task, due to a large corpus or a hot bigram, is
    replicated across several tasks, and its documents are split between them.
    """
    null_id_sentinel = np.iinfo(np.int64).min
    texts = select_id_and_text(docs).withColumn(
        "doc_id", coalesce("doc_id", lit(null_id_sentinel))
    )
    copies = _plan_shard_replicas(texts, model)
    shard_waves = np.arange(model.shards) % _TASK_WAVES
    costs = [
        materialize_and_free_shuffles(
            _compute_document_costs(texts, model, copies * (shard_waves == wave))
        )
        for wave in np.unique(shard_waves)
    ]
    return (
        union_all(costs)
        .groupBy(nullif("doc_id", lit(null_id_sentinel)).alias("doc_id"))
        .agg(
            F.sum("n_tokens").alias("n_tokens"),
            (F.sum("cost") * _NATS_PER_UNIT / F.sum("n_tokens")).alias("cross_entropy"),
        )
    )


def _compute_document_costs(
    texts: DataFrame, model: LanguageModel, copies: np.ndarray
) -> DataFrame:
    """Compute each document's token count and cost over the shards with at least one replica."""
    first_tasks = lengths_to_offsets(copies)
    tasks = int(first_tasks[-1])
    build_requests = partial(
        _build_score_requests, frequent=model.frequent, first_tasks=first_tasks
    )
    start_task, end_task = (
        get(lit(first_tasks.tolist()), col("shard") + offset) for offset in (0, 1)
    )
    counts = model.counts.filter(start_task < end_task)
    counts = counts.withColumn("shard", explode(sequence(start_task, end_task - 1)))
    shuffled = deliver(
        texts.mapInArrow(build_requests, SHUFFLE_BLOCK_SCHEMA).union(counts), tasks
    )
    replies = shuffled.mapInArrow(
        partial(_process_score_requests, summary=model.summary, tasks=tasks),
        SHUFFLE_BLOCK_SCHEMA,
    )
    return total_by_key(
        replies, _REPLIES_CHANNEL, tasks, ["doc_id", "n_tokens", "cost"]
    )


def _assign_shards(tokens: np.ndarray, before: np.ndarray, shards: int) -> np.ndarray:
    """Shard rare tokens by token id, and frequent tokens by (preceding token, token)."""
    return hash_to_shard(
        np.where(tokens < 0, tokens, hash_ngram(before, tokens)), shards
    )


def _plan_shard_replicas(texts: DataFrame, model: LanguageModel) -> np.ndarray:
    """Return each shard's replica count, based on its sampled load. This doesn't affect scores."""
    frequent, shards = model.frequent, model.shards

    def count_tokens_per_shard(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        token_counts = np.zeros(shards, np.int64)
        for block in iter_text_blocks(batches):
            (u, v, _), _ = extract_trigrams(block["text"], frequent.value)
            token_counts += np.bincount(_assign_shards(v, u, shards), minlength=shards)
        yield pa.record_batch({"shard": np.arange(shards), "tokens": token_counts})

    sampled_counts = texts.sample(_LOAD_SAMPLE, seed=1).mapInArrow(
        count_tokens_per_shard, "shard bigint, tokens bigint"
    )
    copies = np.ones(shards, np.int64)
    for shard, n_tokens in sampled_counts.groupBy("shard").sum("tokens").collect():
        copies[shard] += int(n_tokens / _LOAD_SAMPLE / _TOKENS_PER_TASK)
    return copies


def _get_most_frequent_tokens(texts: DataFrame, limit: int) -> pa.Array:
    token_counts = texts.mapInArrow(_count_tokens, "token string, n bigint")
    token_counts = token_counts.groupBy("token").agg(F.sum("n").alias("n"))
    top_tokens = materialize_and_free_shuffles(
        token_counts.orderBy(desc("n"), "token").limit(limit)
    ).toArrow()
    return top_tokens.sort_by([("n", "descending"), ("token", "ascending")])[
        "token"
    ].combine_chunks()


def _count_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches):
        tokens = tokenize(block["text"])
        yield pa.record_batch(
            {"token": tokens.distinct, "n": np.bincount(tokens.codes)}
        )


def _sum_trigram_counts(
    u: np.ndarray, v: np.ndarray, w: np.ndarray, counts: np.ndarray
) -> list[np.ndarray]:
    """Sum counts per distinct trigram, sorting by frequent token ids for better compression."""
    unique_indices, group_ids = factorize_keys(hash_ngram(u, v, w))
    sort_keys = np.maximum(v, 0) << 32 | np.maximum(w, 0) << 16 | np.maximum(u, 0)
    unique_indices = unique_indices[np.argsort(sort_keys[unique_indices])]
    totals = np.bincount(group_ids, counts).astype(np.int64)[group_ids[unique_indices]]
    return [u[unique_indices], v[unique_indices], w[unique_indices], totals]


def _count_trigrams(
    batches: Iterable[pa.RecordBatch], frequent: Broadcast, shards: int
) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches):
        (u, v, w), _ = extract_trigrams(block["text"], frequent.value)
        is_valid = w != BEGIN
        u, v, w, counts = _sum_trigram_counts(
            u[is_valid], v[is_valid], w[is_valid], np.ones(is_valid.sum(), np.int64)
        )
        yield _COUNTS_CHANNEL.send(_assign_shards(w, v, shards), u, v, w, counts)


def _merge_ngram_counts(
    batches: Iterable[pa.RecordBatch], shards: int
) -> Iterator[pa.RecordBatch]:
    """Merge trigram counts sharded by last token, derive a(v w) and a(w), and reshard by middle token."""
    for blocks in group_by_shard(batches):
        u, v, w, counts = _COUNTS_CHANNEL.fold(blocks, _sum_trigram_counts)
        unique_indices, suffix_ids = factorize_keys(hash_ngram(v, w))
        left, right, bigram_continuations = (
            v[unique_indices],
            w[unique_indices],
            np.bincount(suffix_ids),
        )
        rare_tokens, rare_continuations = np.unique(
            right[right < 0], return_counts=True
        )

        bigrams = [column[left >= 0] for column in (left, right, bigram_continuations)]
        yield _BIGRAMS_CHANNEL.send(
            _assign_shards(bigrams[1], bigrams[0], shards), *bigrams
        )
        unigram_continuations = np.append(rare_continuations, 0)[
            find(rare_tokens, right)
        ][suffix_ids]
        del unique_indices, left
        yield _TRIGRAMS_CHANNEL.send(
            _assign_shards(v, u, shards),
            u,
            v,
            w,
            counts,
            bigram_continuations[suffix_ids],
            unigram_continuations,
        )

        statistics = np.zeros(_MATRIX_SHAPE, np.int64)
        np.add.at(statistics[_CONTEXT_TOTAL], bigrams[0], bigrams[2])
        np.add.at(
            statistics[_FOLLOWERS], (np.minimum(bigrams[2], 3) - 1, bigrams[0]), 1
        )
        np.add.at(statistics[_PREDECESSORS], right[right >= 0], 1)
        np.add.at(
            statistics[_RARE_UNIGRAM_COUNTS], np.minimum(rare_continuations, 5), 1
        )
        np.add.at(statistics[_BIGRAM_COUNTS], np.minimum(bigram_continuations, 5), 1)
        np.add.at(statistics[_TRIGRAM_COUNTS], np.minimum(counts, 5), 1)
        np.add.at(statistics[_RARE_SHAPES], rare_tokens & SHAPE_BITS, 1)
        cell_indices = np.flatnonzero(statistics)
        yield _STATISTICS_CHANNEL.send(
            hash_to_shard(cell_indices >> 12, shards),
            cell_indices,
            statistics.flat[cell_indices],
        )


class _Discounts:
    """Kneser-Ney discounts for counts of 1, 2 and 3+, with defaults if the data is too sparse."""

    def __init__(self, counts_of_counts: np.ndarray):
        self._taken = np.array([0, 0.5, 1, 1.5])
        n, k = counts_of_counts[1:5], np.arange(1, 4)
        if n.all():
            estimated = k - (k + 1) * n[0] / (n[0] + 2 * n[1]) * n[1:] / n[:-1]
            if (estimated > 0).all():
                self._taken[1:] = estimated

    def taken(self, counts: np.ndarray) -> np.ndarray:
        """Return the discount for each count."""
        return self._taken[np.minimum(counts, 3)]

    def kept(self, counts: np.ndarray) -> np.ndarray:
        """Return each count minus its discount."""
        return counts - self.taken(counts)


class _ModelSummary:
    """The fixed-size part of the model: discounts and frequent-token statistics."""

    def __init__(self, statistics: np.ndarray, frequent: pa.Array):
        self.before = statistics[_PREDECESSORS].copy()
        unigram_histogram = np.bincount(np.minimum(self.before, 5), minlength=6)
        unigram_histogram += statistics[_RARE_UNIGRAM_COUNTS, :6]
        self._unigrams = _Discounts(unigram_histogram)
        self.bigrams = _Discounts(statistics[_BIGRAM_COUNTS])
        self.trigrams = _Discounts(statistics[_TRIGRAM_COUNTS])

        shape_counts = np.bincount(classify_token_shapes(frequent), minlength=SHAPES)
        shape_counts += statistics[_RARE_SHAPES, :SHAPES]
        total = statistics[_BIGRAM_COUNTS].sum()
        discount_mass = (
            self._unigrams.taken(np.arange(6)) @ unigram_histogram / total
            if total
            else 1
        )
        # Add 2 to the vocabulary size for the end token and the OOV entry.
        self._total = max(total, 1)
        self._floor = discount_mass / (shape_counts.sum() + 2)
        self.unseen_by_shape = (
            self._floor * (shape_counts + 1) / (shape_counts + 1).sum()
        )

        totals = statistics[_CONTEXT_TOTAL]
        self.totals = np.maximum(totals, 1)
        discount_mass = self.bigrams.taken(np.arange(1, 4)) @ statistics[_FOLLOWERS]
        self.backoffs = np.where(totals > 0, discount_mass / self.totals, 1)

    def unigram_probability(self, before: np.ndarray) -> np.ndarray:
        """Return p1 for each token, given its continuation count a(w)."""
        return self._unigrams.kept(before) / self._total + self._floor


class _TokenStats:
    """p1, a(v .) and backoff weights for frequent tokens, a shard's rare tokens, and OOV tokens.

    A shard holds every trigram centred on its rare tokens, so these can be computed locally.
    """

    def __init__(
        self,
        summary: _ModelSummary,
        v: np.ndarray,
        before: np.ndarray,
        unique_indices: np.ndarray,
    ):
        """Build from each trigram's middle token and a(v w), and one trigram index per (u, v)."""
        is_rare, middle_tokens = v < 0, v[unique_indices]
        self._rare, group_ids, totals = np.unique(
            v[is_rare], return_inverse=True, return_counts=True
        )
        rare_continuations = np.unique(
            middle_tokens[middle_tokens < 0], return_counts=True
        )[1]
        # A bigram is the suffix of a(v w) trigrams, so each contributes 1 / a(v w) of its discount.
        discount_mass = np.bincount(
            group_ids, summary.bigrams.taken(before[is_rare]) / before[is_rare]
        )
        vocab_probs = summary.unigram_probability(
            np.concatenate([summary.before, rare_continuations])
        )
        self.probabilities = np.concatenate([vocab_probs, summary.unseen_by_shape])
        self.totals = np.concatenate([summary.totals, totals, np.ones(SHAPES)])
        self.backoffs = np.concatenate(
            [summary.backoffs, discount_mass / totals, np.ones(SHAPES)]
        )

    def places(self, tokens: np.ndarray) -> np.ndarray:
        """Return each token's index into `probabilities`, `totals` and `backoffs`."""
        indices = tokens.copy()
        rare_tokens = tokens[tokens < 0]
        rare_indices = find(self._rare, rare_tokens)
        indices[tokens < 0] = np.where(
            rare_indices < 0,
            (rare_tokens & SHAPE_BITS) - SHAPES,
            FREQUENT_IDS + rare_indices,
        )
        return indices


class _LookupTable:
    """A key-value table with a default for missing keys. Lookups are sorted for cache locality."""

    def __init__(self, keys: np.ndarray, values: np.ndarray, absent: float):
        order = np.argsort(keys)
        self._keys = keys[order]
        self._values = np.append(values[order], absent)

    def __getitem__(self, keys: np.ndarray) -> np.ndarray:
        order = np.argsort(keys)
        values = np.empty(len(keys))
        values[order] = self._values[find(self._keys, keys[order])]
        return values


class _ModelShard:
    """Backoff weights and n-gram gains for one shard.

    An n-gram's gain is its discounted relative frequency divided by its lower-order probability.
    """

    def __init__(self, blocks: list[pa.RecordBatch], summary: _ModelSummary):
        u, v, w, counts, bigram_continuations, unigram_continuations = (
            _TRIGRAMS_CHANNEL.read(*filter(_TRIGRAMS_CHANNEL.carries, blocks))
        )
        unique_indices, context_ids = factorize_keys(hash_ngram(u, v))
        self._tokens = token_stats = _TokenStats(
            summary, v, bigram_continuations, unique_indices
        )
        totals = np.bincount(context_ids, counts)
        discount_mass = np.bincount(context_ids, summary.trigrams.taken(counts))
        self._backoffs = _LookupTable(
            hash_ngram(u[unique_indices], v[unique_indices]),
            discount_mass / totals,
            absent=1,
        )
        gains = summary.trigrams.kept(counts) / totals[context_ids]
        del unique_indices, context_ids, totals, discount_mass, counts

        unigram_continuations[w >= 0] = summary.before[w[w >= 0]]
        unigram_probs = summary.unigram_probability(unigram_continuations)
        middle_indices = token_stats.places(v)
        suffix_gains = (
            summary.bigrams.kept(bigram_continuations)
            / token_stats.totals[middle_indices]
            / unigram_probs
        )
        gains /= unigram_probs * (token_stats.backoffs[middle_indices] + suffix_gains)
        del bigram_continuations, unigram_continuations, unigram_probs, middle_indices
        self._trigram_gains = _LookupTable(hash_ngram(u, v, w), gains, absent=0)

        left, right, bigram_continuations = _BIGRAMS_CHANNEL.read(
            *filter(_BIGRAMS_CHANNEL.carries, blocks)
        )
        gains = summary.bigrams.kept(bigram_continuations) / token_stats.totals[left]
        gains /= token_stats.probabilities[token_stats.places(right)]
        self._bigram_gains = _LookupTable(
            np.concatenate([hash_ngram(left, right), hash_ngram(v[v < 0], w[v < 0])]),
            np.concatenate([gains, suffix_gains[v < 0]]),
            absent=0,
        )

    def costs(self, u: np.ndarray, v: np.ndarray, w: np.ndarray) -> np.ndarray:
        """Return each trigram's fixed-point contribution to its text's negative log-likelihood."""
        token_stats = self._tokens
        middle_indices = self._tokens.places(v)
        context_hashes = hash_ngram(u, v)
        factors = (
            self._backoffs[context_hashes]
            + self._trigram_gains[hash_ngram(context_hashes, w)]
        )
        bigram_factors = np.where(
            u < 0,
            1,
            token_stats.backoffs[np.maximum(u, 0)] + self._bigram_gains[context_hashes],
        )
        factors *= np.where(
            v == BEGIN, 1, token_stats.probabilities[middle_indices] * bigram_factors
        )
        rare_indices = np.flatnonzero(v < 0)
        gains = self._bigram_gains[hash_ngram(v[rare_indices], w[rare_indices])]
        factors[rare_indices] *= (
            token_stats.backoffs[middle_indices[rare_indices]] + gains
        )
        return np.rint(-np.log(factors) / _NATS_PER_UNIT).astype(np.int64)


def _build_score_requests(
    batches: Iterable[pa.RecordBatch], frequent: Broadcast, first_tasks: np.ndarray
) -> Iterator[pa.RecordBatch]:
    copies = np.diff(first_tasks)
    for block in iter_text_blocks(batches):
        (u, v, w), counts = extract_trigrams(block["text"], frequent.value)
        doc_ids = block["doc_id"].to_numpy()
        shard_ids = _assign_shards(v, u, len(copies))
        active_indices = np.flatnonzero(copies[shard_ids])
        row_indices = np.repeat(np.arange(len(doc_ids)), counts)[active_indices]
        shard_ids = shard_ids[active_indices]
        salts = hash_to_shard(doc_ids >> _NEIGHBOUR_BITS, 1 << 31)[row_indices]
        task_ids = first_tasks[shard_ids] + salts % copies[shard_ids]
        downcast_task_ids = task_ids.astype(np.min_scalar_type(first_tasks[-1]))
        yield _REQUESTS_CHANNEL.send(
            downcast_task_ids,
            doc_ids[row_indices],
            u[active_indices],
            v[active_indices],
            w[active_indices],
        )


def _process_score_requests(
    batches: Iterable[pa.RecordBatch], summary: Broadcast, tasks: int
) -> Iterator[pa.RecordBatch]:
    for shard_batches in group_by_shard(batches):
        count_batches, shard = [], None
        for batch in shard_batches:
            if not _REQUESTS_CHANNEL.carries(batch):
                count_batches.append(batch)
                continue
            shard = shard or _ModelShard(count_batches, summary.value)
            doc_ids, u, v, w = _REQUESTS_CHANNEL.read(batch)
            offsets = find_run_offsets(doc_ids)
            doc_ids = doc_ids[offsets[:-1]]
            n_tokens = row_sums(w != BEGIN, offsets)
            costs = row_sums(shard.costs(u, v, w), offsets)
            target_tasks = hash_to_shard(doc_ids >> _NEIGHBOUR_BITS, tasks)
            yield _REPLIES_CHANNEL.send(target_tasks, doc_ids, n_tokens, costs)
