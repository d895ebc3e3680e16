"""Training and persistence of linear models on categorical features or sets of terms."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, HashingTF
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count
from pyspark.sql.types import ArrayType

from funnelhouse.sources.scratch import materialize, create_scratch_dir

# L2 penalty, in rows. It shrinks rare categories towards the mean and weakens as the data grows.
_PRIOR_ROWS = 5.0


class NotConvergedError(RuntimeError):
    """Raised when training reaches the iteration limit without converging."""


@dataclass(frozen=True)
class FitConfig:
    """Model training settings.

    Categories are hashed into `hash_buckets`, so the model size is fixed and unseen values need no
    special handling. Colliding categories share a weight, so keep it well above their cardinality.
    Training stops when the improvement falls below `tolerance`. `max_iterations` only guards
    against non-convergence: reaching it raises an error, and no model is saved.
    """

    hash_buckets: int = 2**13
    tolerance: float = 1e-4
    max_iterations: int = 10_000


def aggregate_class_counts(
    train_df: DataFrame, feature_cols: Sequence[str], label_col: str
) -> DataFrame:
    """Build weighted classification examples: the `count` per feature and label combination."""
    return train_df.groupBy(*feature_cols, label_col).count()


def aggregate_label_means(
    train_df: DataFrame, feature_cols: Sequence[str], label_col: str
) -> DataFrame:
    """Build weighted least squares examples: the mean label and `count` per feature combination."""
    return train_df.groupBy(*feature_cols).agg(
        avg(label_col).alias(label_col), count("*").alias("count")
    )


def _build_hasher(
    df: DataFrame, feature_cols: Sequence[str], num_buckets: int
) -> FeatureHasher | HashingTF:
    """Return `HashingTF` for one array column of terms, or `FeatureHasher` for categoricals."""
    if isinstance(df.schema[feature_cols[0]].dataType, ArrayType):
        (terms_col,) = feature_cols
        return HashingTF(
            inputCol=terms_col,
            outputCol="features",
            numFeatures=num_buckets,
            binary=True,
        )
    return FeatureHasher(
        inputCols=list(feature_cols), outputCol="features", numFeatures=num_buckets
    )


def fit_and_save(
    weighted_df: DataFrame,
    feature_cols: Sequence[str],
    estimator: LogisticRegression | LinearRegression,
    model_dir: str | None = None,
    fit_config: FitConfig = FitConfig(),
    preprocessing_stages: Sequence[Estimator] = (),
) -> PipelineModel | None:
    """Fit the pipeline, save it to the new directory `model_dir`, and return the reloaded model.

    Examples are pre-aggregated and weighted by `count`, so an iteration's cost scales with distinct
    combinations rather than rows. Returns None for empty input. Defaults to a scratch directory.
    """
    train_df = materialize(weighted_df)
    row_count = train_df.agg(F.sum("count")).first()[0]
    if not row_count:
        return None
    hasher = _build_hasher(train_df, feature_cols, fit_config.hash_buckets)
    estimator.setParams(
        weightCol="count",
        regParam=_PRIOR_ROWS / row_count,
        standardization=False,
        maxIter=fit_config.max_iterations,
        tol=fit_config.tolerance,
    )
    model = Pipeline(stages=[*preprocessing_stages, hasher, estimator]).fit(train_df)
    if model.stages[-1].summary.totalIterations >= fit_config.max_iterations:
        raise NotConvergedError(
            f"no convergence within {fit_config.max_iterations} iterations"
        )
    model_dir = model_dir or f"{create_scratch_dir(train_df.sparkSession)}/model"
    model.save(model_dir)
    return PipelineModel.load(model_dir)
