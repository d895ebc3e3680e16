"""Detect personal data (PII) by bootstrapping context patterns from known entities.

Email addresses, IP addresses, card numbers and phone numbers are matched by format and used as
seeds. The words around each seed and candidate identifier form lexical patterns, and patterns
and instances form a bipartite graph over the corpus. A pattern that mostly matches known
instances is trusted, and its other instances are added to the known set (Agichtein and Gravano
2000). Each distinct instance counts once, so duplicate documents add no evidence.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import count, islice

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    explode,
    inline,
    lit,
    lower,
    monotonically_increasing_id,
    regexp_extract_all,
    sort_array,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from funnelhouse.functions.columns import record
from funnelhouse.llm.corpus import select_id_and_text, materialize_and_free_shuffles
from funnelhouse.llm.mentions import (
    BASE_KINDS,
    CANDIDATE,
    SHORT_NUMBER,
    TOKEN_PATTERN,
    find_mentions,
)
from funnelhouse.llm.words import iter_text_blocks
from funnelhouse.operators.joins import broadcast_if_small, join_skewed

_MENTION_TYPE = pa.struct(
    {
        "start": pa.int32(),
        "end": pa.int32(),
        "kind": pa.string(),
        "instance": pa.string(),
        "patterns": pa.list_(pa.string()),
    }
)
_MENTIONS_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "mentions": pa.list_(_MENTION_TYPE)}
)


@dataclass(frozen=True)
class BootstrapConfig:
    """Thresholds for trusting a pattern, and an optional limit on bootstrap iterations.

    If `generations` is None, iteration continues until no new instances are found. Confidence
    decays with each iteration, which limits semantic drift from the seeds.
    """

    min_confidence: float = 0.8
    min_support: int = 5
    generations: int | None = None


def find_personal_data(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    settings: BootstrapConfig = BootstrapConfig(),
) -> DataFrame:
    """Return `doc_id` and `spans` of `kind`, `start` and `end` (exclusive, in code points).

    `kind` is one of `BASE_KINDS`, or 'identifier' for bootstrapped matches. `seeds` can supply
    additional known identifiers, such as customer numbers or usernames, in an `instance` column.
    A seed matches wherever it occurs as a whole token: letters and digits, joined by `_./-`.

    An identifier of any length that contains a digit and matches a trusted pattern is reported
    throughout the corpus. A short plain number is reported only where it matches such a pattern.
    Words without digits are indistinguishable from prose and are reported only if they are seeds.

    Each input row yields one output row, including duplicates and null ids. Null or empty texts
    have no spans. Spans are sorted by start, then in `BASE_KINDS` order. Other columns are ignored.
    """
    texts = _with_matching_seeds(select_id_and_text(docs), seeds)
    extracted = texts.mapInArrow(_extract_mentions, from_arrow_schema(_MENTIONS_SCHEMA))
    doc_mentions = materialize_and_free_shuffles(
        extracted.withColumn("row", monotonically_increasing_id())
    )
    mentions = doc_mentions.select("row", inline("mentions"))
    is_short_number = col("kind") == SHORT_NUMBER
    known_instances, trusted_patterns = learn_from_seeds(
        mentions.where(~is_short_number), seeds, settings
    )
    number_spans = (
        mentions.where(is_short_number)
        .select("row", "start", "end", explode("patterns").alias("pattern"))
        .join(broadcast_if_small(trusted_patterns), "pattern", "semi")
        .select("row", "start", "end", lit(CANDIDATE).alias("kind"))
        .distinct()
    )
    identifier_spans = (
        mentions.where(col("kind") == CANDIDATE)
        .join(
            broadcast_if_small(known_instances.select("instance")), "instance", "semi"
        )
        .select(number_spans.columns)
        .union(number_spans)
        .groupBy("row")
        .agg(
            collect_list(_mention_sort_key(struct("start", "end", "kind"))).alias(
                "exposed"
            )
        )
    )
    base_spans = transform(
        F.filter("mentions", lambda m: m["kind"].isin(*BASE_KINDS)), _mention_sort_key
    )
    spans = transform(
        sort_array(concat(base_spans, coalesce("exposed", array()))),
        lambda span: record(kind=span["kind"], start=span["start"], end=span["end"]),
    )
    return doc_mentions.join(identifier_spans, "row", "left").select(
        "doc_id", spans.alias("spans")
    )


def learn_from_seeds(
    mentions: DataFrame, seeds: DataFrame | None, settings: BootstrapConfig
) -> tuple[DataFrame, DataFrame]:
    """Return seed and learned instances (`instance`, `confidence`) and trusted patterns (`pattern`).

    Seeds have confidence 1. A pattern's confidence is the mean over its instances, with unknowns as
    0 and one extra unknown for smoothing. A new instance inherits that of its best trusted pattern.
    """
    edges = materialize_and_free_shuffles(
        mentions.select("instance", "kind", explode("patterns").alias("pattern"))
        .groupBy("instance", "pattern")
        .agg(bool_or(col("kind") == CANDIDATE).alias("is_candidate"))
    )
    seed_instances = mentions.where(col("kind").isin(*BASE_KINDS)).select("instance")
    if seeds is not None:
        seed_instances = seed_instances.union(seeds.select(lower("instance")))
    known_instances = materialize_and_free_shuffles(
        seed_instances.distinct().withColumn("confidence", lit(1).cast("decimal(7,6)"))
    )
    trusted_patterns = edges.limit(0)

    for _ in islice(count(), settings.generations):
        # Decimal sums are order-independent, which keeps task retries deterministic.
        confidence = (F.sum("confidence") / (F.count("*") + 1)).cast("decimal(7,6)")
        trusted_patterns = materialize_and_free_shuffles(
            join_skewed(
                edges, broadcast_if_small(known_instances), ["instance"], "left"
            )
            .groupBy("pattern")
            .agg(F.count("confidence").alias("support"), confidence.alias("confidence"))
            .where(col("support") >= settings.min_support)
            .where(col("confidence") >= settings.min_confidence)
        )
        new_instances = materialize_and_free_shuffles(
            join_skewed(
                edges.where("is_candidate"),
                broadcast_if_small(trusted_patterns),
                ["pattern"],
            )
            .groupBy("instance")
            .agg(F.max("confidence").alias("confidence"))
            .join(broadcast_if_small(known_instances), "instance", "anti")
        )
        if new_instances.isEmpty():
            break
        known_instances = known_instances.unionByName(new_instances)
    return known_instances, trusted_patterns.select("pattern")


def _with_matching_seeds(texts: DataFrame, seeds: DataFrame | None) -> DataFrame:
    """Add a `seeds` column with the seeds found in each text, so no task needs the full list."""
    if seeds is None:
        return texts.withColumn("seeds", lit(None).cast("array<string>"))
    keyed_texts = texts.withColumn("key", xxhash64("text"))
    tokens = regexp_extract_all(
        "text", lit(TOKEN_PATTERN.replace(r"\w", r"[\p{L}\p{N}_]")), 0
    )
    lowercase_tokens = array_distinct(transform(tokens, lambda token: lower(token)))
    lowercase_seeds = materialize_and_free_shuffles(
        seeds.select(lower("instance").alias("instance"))
    )
    seeds_by_text = materialize_and_free_shuffles(
        keyed_texts.select("key", explode(lowercase_tokens).alias("instance"))
        .join(broadcast_if_small(lowercase_seeds), "instance", "semi")
        .groupBy("key")
        .agg(collect_set("instance").alias("seeds"))
    )
    return join_skewed(
        keyed_texts, broadcast_if_small(seeds_by_text), ["key"], "left"
    ).drop("key")


def _mention_sort_key(mention: Column) -> Column:
    rank = array_position(lit([*BASE_KINDS, CANDIDATE]), mention["kind"])
    return record(
        start=mention["start"], rank=rank, end=mention["end"], kind=mention["kind"]
    )


def _extract_mentions(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches):
        # Prefilter: every mention except a user-supplied seed contains a digit or an @.
        has_digit_or_at = pc.match_substring_regex(block["text"], "[0-9@]")
        texts = pc.if_else(
            pc.or_(has_digit_or_at, block["seeds"].is_valid()), block["text"], ""
        )
        mentions = [
            find_mentions(text, set(seeds or ())) if text else []
            for text, seeds in zip(texts.to_pylist(), block["seeds"].to_pylist())
        ]
        yield pa.record_batch([block["doc_id"], mentions], schema=_MENTIONS_SCHEMA)
