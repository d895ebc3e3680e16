"""Perplexity-based quality filtering with a language model trained on trusted documents."""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    exp,
    expr,
    greatest,
    lit,
    percentile,
    pmod,
    when,
    xxhash64,
)

from funnelhouse.llm.corpus import (
    select_id_and_text,
    materialize_and_free_shuffles,
    exclude_documents,
)
from funnelhouse.llm.kneser_ney import score_texts, train_model
from funnelhouse.operators.joins import broadcast_if_small
from funnelhouse.sources.scratch import create_scratch_dir, scratch_scope

_SCORE_SCHEMA = "doc_id bigint, n_tokens bigint, cross_entropy double"
# Cross-entropies are rounded to this many steps per nat before computing exact quantiles.
_STEPS_PER_NAT = 1000


@dataclass(frozen=True)
class PerplexityCutoff:
    """Settings for deriving a per-language perplexity threshold from quantiles.

    The threshold is `factor` times the `quantile` of the language's trusted documents, with their
    `trusted_quantile` as a lower bound. Texts are deduplicated first, and untrusted documents do
    not affect it. A language with no scored trusted documents falls back to all its distinct texts.
    Scores of short documents are noisy, so each score is smoothed before the comparison with a
    prior of `prior_tokens` tokens at the median cross-entropy of those same texts.
    """

    quantile: float = 0.75
    factor: float = 8.0
    trusted_quantile: float = 0.95
    prior_tokens: int = 30


def classify_quality(
    docs: DataFrame,
    trusted_ids: DataFrame,
    cutoff: PerplexityCutoff = PerplexityCutoff(),
) -> DataFrame:
    """Return `doc_id`, `lang`, `n_tokens`, `perplexity`, per-language `max_perplexity` and `kept`.

    `docs` must also have a `lang` column. `trusted_ids` lists the training documents by `doc_id`,
    and all of them are used. A model underestimates perplexity on its own training data, so the
    corpus is split into two folds by text hash and each is scored by the other fold's model.

    Rows with the same id, including null, are grouped into one document with the minimum `lang`.
    A null `lang` is treated as a separate language. Null or blank texts are rejected. A document
    exactly at the threshold is kept. If the other fold has no trusted text, the document is kept
    with a null perplexity. Other columns are ignored.
    """
    trusted_ids = materialize_and_free_shuffles(
        trusted_ids.select(col("doc_id").cast("bigint")).dropna().distinct()
    )
    doc_metadata = docs.select(
        col("doc_id").cast("bigint"),
        col("lang").cast("string"),
        coalesce(col("text").rlike(r"\S"), lit(False)).alias("has_text"),
        xxhash64("text").alias("text_hash"),
    )
    total_nats = F.sum(col("cross_entropy") * col("n_tokens"))
    scored_docs = materialize_and_free_shuffles(
        doc_metadata.unionByName(
            _compute_held_out_scores(docs, trusted_ids), allowMissingColumns=True
        )
        .unionByName(
            trusted_ids.withColumn("is_trusted", lit(True)), allowMissingColumns=True
        )
        .groupBy("doc_id")
        .agg(
            *(F.min(name).alias(name) for name in ("lang", "text_hash")),
            *(F.max(flag).alias(flag) for flag in ("has_text", "is_trusted")),
            F.sum("n_tokens").alias("n_tokens"),
            (total_nats / F.sum("n_tokens")).alias("cross_entropy"),
        )
        .filter("has_text IS NOT NULL")
    )
    thresholds = materialize_and_free_shuffles(
        _compute_language_thresholds(
            scored_docs.filter("has_text AND n_tokens > 0"), cutoff
        )
    )

    weight = col("n_tokens") / (col("n_tokens") + cutoff.prior_tokens)
    smoothed_entropy = col("median") + weight * (col("cross_entropy") - col("median"))
    return scored_docs.join(
        broadcast_if_small(thresholds), expr("lang <=> language"), "left"
    ).select(
        "doc_id",
        "lang",
        "n_tokens",
        exp("cross_entropy").alias("perplexity"),
        exp("limit").alias("max_perplexity"),
        (col("has_text") & coalesce(smoothed_entropy <= col("limit"), lit(True))).alias(
            "kept"
        ),
    )


def filter_by_perplexity(
    docs: DataFrame,
    trusted_ids: DataFrame,
    cutoff: PerplexityCutoff = PerplexityCutoff(),
) -> DataFrame:
    """Return the documents that pass `classify_quality`, with all columns unchanged."""
    return exclude_documents(
        docs, classify_quality(docs, trusted_ids, cutoff).filter("NOT kept")
    )


def _compute_held_out_scores(docs: DataFrame, trusted_ids: DataFrame) -> DataFrame:
    """Score the two folds sequentially so that only one model is on disk at a time."""
    texts = select_id_and_text(docs)
    scores_dir = create_scratch_dir(docs.sparkSession)
    fold = pmod(xxhash64("text"), lit(2))
    for held_out_fold in (0, 1):
        with scratch_scope():
            train_texts = texts.filter(fold != held_out_fold)
            model = train_model(
                train_texts.join(broadcast_if_small(trusted_ids), "doc_id", "semi")
            )
            if not model.counts.isEmpty():
                scores = score_texts(texts.filter(fold == held_out_fold), model)
                materialize_and_free_shuffles(scores, f"{scores_dir}/{held_out_fold}")
    return docs.sparkSession.read.schema(_SCORE_SCHEMA).parquet(
        scores_dir, recursiveFileLookup=True
    )


def _compute_language_thresholds(
    scored_docs: DataFrame, cutoff: PerplexityCutoff
) -> DataFrame:
    """Return the `median` cross-entropy and the threshold (`limit`) for each `language`.

    An exact percentile keeps a count per distinct value, so scores are rounded to bound cardinality.
    """
    rounded_entropy = ceil(col("cross_entropy") * _STEPS_PER_NAT) / _STEPS_PER_NAT
    distinct_texts = scored_docs.groupBy(
        "lang", "text_hash", rounded_entropy.alias("step")
    ).agg(F.max("is_trusted").alias("is_trusted"))

    def quantile_with_fallback(fraction: float) -> Column:
        return coalesce(trusted_quantile(fraction), percentile("step", fraction))

    def trusted_quantile(fraction: float) -> Column:
        return percentile(when(col("is_trusted"), col("step")), fraction)

    threshold = quantile_with_fallback(cutoff.quantile) + math.log(cutoff.factor)
    return distinct_texts.groupBy(col("lang").alias("language")).agg(
        quantile_with_fallback(0.5).alias("median"),
        greatest(threshold, trusted_quantile(cutoff.trusted_quantile)).alias("limit"),
    )
