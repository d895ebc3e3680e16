"""Loss theme classifier trained on manually labelled closing reasons.

Keyword matching misses free text such as "no hay técnicos en su provincia". A multinomial
logistic regression recognises such wordings and learns to ignore the surrounding phrases.
"""

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    array_remove,
    coalesce,
    col,
    concat,
    concat_ws,
    count_distinct,
    flatten,
    get,
    greatest,
    length,
    lit,
    sequence,
    size,
    split,
    substring,
    transform,
    when,
)

from funnelhouse.functions.text import normalize_text, not_blank, normalize_words
from funnelhouse.operators.projections import with_columns_no_pushdown
from funnelhouse.predictions.learning import (
    FitConfig,
    fit_and_save,
    aggregate_class_counts,
)
from funnelhouse.sources.readers import read_source
from funnelhouse.sources.schemas import EVENTS

# Text terms have higher cardinality than categorical prospect features, so use more hash buckets.
TEXT_FIT_CONFIG = FitConfig(hash_buckets=2**15)

_CHAR_NGRAM_SIZE = 4


def _char_ngrams(word: Column) -> Column:
    """Return a word's character n-grams, most of which are unaffected by a typo or inflection."""
    padded = concat(lit("<"), word, lit(">"))
    starts = sequence(lit(1), greatest(length(padded) - _CHAR_NGRAM_SIZE + 1, lit(1)))
    return transform(starts, lambda start: substring(padded, start, _CHAR_NGRAM_SIZE))


def _with_terms(reasons: DataFrame) -> DataFrame:
    """Add `_terms`: distinct words, bigrams and character n-grams of the full `change_reason`."""
    words = split(normalize_words(coalesce("change_reason", lit(""))), " ")
    reasons = with_columns_no_pushdown(reasons, _words=array_remove(words, ""))
    bigrams = transform(
        "_words", lambda word, i: concat_ws(" ", word, get("_words", i + 1))
    )
    char_ngrams = flatten(transform(array_distinct("_words"), _char_ngrams))
    return reasons.withColumn(
        "_terms", array_distinct(concat("_words", bigrams, char_ngrams))
    )


def fit_themes(
    labelled: DataFrame,
    model_dir: str | None = None,
    fitting: FitConfig = TEXT_FIT_CONFIG,
) -> PipelineModel | None:
    """Train on all rows with a `theme` and words in `change_reason`; return None if there are none.

    Rows are weighted equally, so a text with conflicting labels tends towards the most frequent.
    """
    examples = (
        _with_terms(labelled.filter(not_blank("theme")))
        .filter(size("_words") > 0)
        .withColumn("_label", normalize_text("theme"))
    )
    indexer = StringIndexer(
        inputCol="_label", outputCol="_class", stringOrderType="alphabetAsc"
    )
    estimator = LogisticRegression(
        labelCol="_class", probabilityCol="_chances", family="multinomial"
    )
    class_counts = aggregate_class_counts(examples, ["_terms"], "_label")
    return fit_and_save(
        class_counts, ["_terms"], estimator, model_dir, fitting, [indexer]
    )


def predict_themes(reasons: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Add the predicted `theme` of each `change_reason`, and its probability as `confidence`.

    Both are null for a reason without words, and for all reasons if there is no model.
    """
    if model is None:
        null_cols = {
            "theme": lit(None).cast("string"),
            "confidence": lit(None).cast("double"),
        }
        return reasons.withColumns(null_cols)
    scored = model.transform(
        _with_terms(reasons.selectExpr("struct(*) AS _row", "change_reason"))
    )
    theme = get(lit(list(model.stages[0].labels)), col("prediction").cast("int"))
    has_words = size("_words") > 0
    return scored.select(
        *(
            col("_row")[name].alias(name)
            for name in reasons.drop("theme", "confidence").columns
        ),
        when(has_words, theme).alias("theme"),
        when(has_words, array_max(vector_to_array(col("_chances")))).alias(
            "confidence"
        ),
    )


def closing_reason_themes(
    spark: SparkSession,
    source_dir: str,
    model_dir: str | None = None,
    fitting: FitConfig = TEXT_FIT_CONFIG,
) -> DataFrame:
    """Return each distinct closing reason with its closure count, predicted theme and confidence.

    The model is trained on all of `closing_reason_reviews`, deduplicated across loads. Reasons
    with many closures and low confidence are the best candidates to label next.
    """
    labelled = (
        read_source(spark, source_dir, "closing_reason_reviews")
        .drop("proctime")
        .distinct()
    )
    reasons = (
        read_source(spark, source_dir, EVENTS)
        .filter((col("feed") == "closed") & not_blank("change_reason"))
        .groupBy("change_reason")
        .agg(count_distinct("event_id").alias("closures"))
    )
    return predict_themes(reasons, fit_themes(labelled, model_dir, fitting))
