"""Prospect-level and contact-level predictions.

Each result includes the actual outcome, where known, so that the model can be evaluated on
held-out rows. `model_dir` is a new directory in which to save the fitted model, and `fitting` is
the training configuration.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    col,
    get,
    isnotnull,
    lit,
    log1p,
    year,
)

from funnelhouse.functions.columns import as_flag
from funnelhouse.functions.parsing import parse_id
from funnelhouse.functions.times import timestamp_ntz_literal, seconds_between
from funnelhouse.models.attribution import FIRST_ATTRIBUTED_YEAR
from funnelhouse.models.staging import Staging
from funnelhouse.operators.projections import with_columns_no_pushdown
from funnelhouse.predictions.features import (
    FIRST_CONTACT_FEATURES,
    PREMISES_FEATURES,
    ROUTING_FEATURES,
    build_creation_features,
    build_first_contact_features,
)
from funnelhouse.predictions.learning import (
    FitConfig,
    fit_and_save,
    aggregate_class_counts,
    aggregate_label_means,
)
from funnelhouse.sources.scratch import materialize

DEFAULT_SPLIT = datetime(2024, 7, 1)

_SECONDS_PER_DAY = 86_400


def _train_test_split(
    examples: DataFrame, is_training: Column
) -> tuple[DataFrame, DataFrame]:
    """Split into training and test sets; rows where `is_training` is null go to the test set."""
    materialized = materialize(examples)
    return materialized.filter(is_training), materialized.filter(
        ~is_training.eqNullSafe(True)
    )


def _created_before(split: datetime) -> Column:
    return col("dh_prospect_creation") < timestamp_ntz_literal(split)


def _fit_predict_probability(
    examples: DataFrame,
    is_training: Column,
    feature_cols: Sequence[str],
    label_col: str,
    model_dir: str | None,
    fitting: FitConfig,
) -> DataFrame:
    """Fit a classifier and return test rows with the `probability` of label 1 (0.5 if no model)."""
    train_df, test_df = _train_test_split(examples, is_training)
    estimator = LogisticRegression(
        labelCol=label_col, probabilityCol="chances", family="binomial"
    )
    class_counts = aggregate_class_counts(train_df, feature_cols, label_col)
    model = fit_and_save(class_counts, feature_cols, estimator, model_dir, fitting)
    if model is None:
        return test_df.withColumn("probability", lit(0.5))
    return model.transform(test_df).withColumn(
        "probability", vector_to_array("chances")[1]
    )


def install_propensity(
    spark: SparkSession,
    source_dir: str,
    split: datetime = DEFAULT_SPLIT,
    model_dir: str | None = None,
    fitting: FitConfig = FitConfig(),
) -> DataFrame:
    """Predict installation probability at creation for prospects created on or after `split`."""
    staging = Staging.over(spark, source_dir)
    examples = (
        staging.state("id_prospect", "dh_prospect_creation", "is_installed")
        .filter("dh_prospect_creation IS NOT NULL")
        .withColumn("installed", as_flag(col("is_installed")))
        .join(build_creation_features(staging), "id_prospect")
    )
    feature_cols = (*PREMISES_FEATURES, *ROUTING_FEATURES)
    is_training = _created_before(split)
    scored = _fit_predict_probability(
        examples, is_training, feature_cols, "installed", model_dir, fitting
    )
    return scored.select("id_prospect", "installed", "probability")


def lead_conversion_score(
    spark: SparkSession,
    source_dir: str,
    split: datetime = DEFAULT_SPLIT,
    model_dir: str | None = None,
    fitting: FitConfig = FitConfig(),
) -> DataFrame:
    """Predict prospect conversion probability for contacts first dialled on or after `split`."""
    staging = Staging.over(spark, source_dir)
    creations = staging.events.filter("feed = 'created'")
    prospect_codes = (
        with_columns_no_pushdown(creations, id_easy_code=parse_id("id_easy_code"))
        .selectExpr("id_easy_code", "1 AS converted")
        .distinct()
    )
    examples = (
        build_first_contact_features(staging.call_center)
        .join(prospect_codes, "id_easy_code", "left")
        .fillna({"converted": 0})
    )
    is_training = col("first_contact") < timestamp_ntz_literal(split)
    scored = _fit_predict_probability(
        examples, is_training, FIRST_CONTACT_FEATURES, "converted", model_dir, fitting
    )
    return scored.select("id_easy_code", "first_contact", "converted", "probability")


def days_to_install_estimate(
    spark: SparkSession,
    source_dir: str,
    split: datetime = DEFAULT_SPLIT,
    model_dir: str | None = None,
    fitting: FitConfig = FitConfig(),
) -> DataFrame:
    """Predict days from creation to installation for won prospects created on or after `split`.

    Durations are long-tailed, so the target is log-transformed. This estimates the typical
    duration rather than a mean inflated by a few outliers.
    """
    staging = Staging.over(spark, source_dir)
    seconds = seconds_between("dh_prospect_creation", "dh_installation")
    examples = (
        staging.state("id_prospect", "dh_prospect_creation", "dh_installation")
        .filter(
            (year("dh_prospect_creation") >= FIRST_ATTRIBUTED_YEAR) & (seconds >= 0)
        )
        .withColumn("actual_days", seconds.cast("double") / _SECONDS_PER_DAY)
        .withColumn("log_days", log1p("actual_days"))
        .join(build_creation_features(staging), "id_prospect")
    )
    train_df, test_df = _train_test_split(examples, _created_before(split))
    estimator = LinearRegression(labelCol="log_days", solver="l-bfgs")
    label_means = aggregate_label_means(train_df, PREMISES_FEATURES, "log_days")
    model = fit_and_save(label_means, PREMISES_FEATURES, estimator, model_dir, fitting)
    test_df = (
        model.transform(test_df)
        if model
        else test_df.withColumn("prediction", lit(0.0))
    )
    return test_df.selectExpr(
        "id_prospect",
        "actual_days",
        "greatest(expm1(prediction), 0D) AS predicted_days",
    )


def missing_channel_estimate(
    spark: SparkSession,
    source_dir: str,
    split: datetime = DEFAULT_SPLIT,
    model_dir: str | None = None,
    fitting: FitConfig = FitConfig(),
) -> DataFrame:
    """Predict the channel of each prospect that is unattributed or created on or after `split`."""
    staging = Staging.over(spark, source_dir)
    state, attributed = staging.state_and_attribution()
    known_channels = attributed.selectExpr(
        "id_prospect", "channel_cdm AS known_channel"
    )
    examples = (
        state.select("id_prospect", "dh_prospect_creation")
        .join(known_channels, "id_prospect", "left")
        .join(build_creation_features(staging), "id_prospect")
    )
    train_df, test_df = _train_test_split(
        examples, isnotnull("known_channel") & _created_before(split)
    )
    indexer = StringIndexer(
        inputCol="known_channel", outputCol="label", handleInvalid="keep"
    )
    estimator = LogisticRegression(probabilityCol="chances", family="multinomial")
    class_counts = aggregate_class_counts(train_df, ROUTING_FEATURES, "known_channel")
    model = fit_and_save(
        class_counts, ROUTING_FEATURES, estimator, model_dir, fitting, [indexer]
    )

    channel = lit(None).cast("string")
    confidence = lit(None).cast("double")
    if model:
        test_df = model.transform(test_df)
        channels = model.stages[0].labels
        # Exclude the indexer's extra class for unseen labels, which is not a valid prediction.
        probabilities = F.slice(vector_to_array("chances"), 1, len(channels))
        confidence = array_max(probabilities)
        channel = get(
            lit(channels), array_position(probabilities, confidence).cast("int") - 1
        )
    return test_df.select(
        "id_prospect",
        "known_channel",
        channel.alias("predicted_channel"),
        confidence.alias("confidence"),
    )
